"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Names that collide with the operators' output or intermediate columns, plus a dotted name and a SQL keyword.
CONFLICTING_COLUMN_NAMES = (
    "size",
    "count",
    "score",
    "kept",
    "digest",
    "copies",
    "node",
    "length",
    "offset",
    "piece",
    "text_hash",
    "place",
    "winner",
    "component",
    "target",
    "chance",
    "found",
    "payload",
    "refers_to",
    "_salt",
    "a.b",
    "select",
)
SYLLABLES = ("ka", "lo", "mi", "ne", "pu", "ra", "si", "to", "vé", "zü")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame, using defaults for `lang` and `source` when a row omits them."""
    return spark.createDataFrame(
        [(*row, *("xx", "web")[len(row) - 2 :]) for row in rows], DOCUMENT_SCHEMA
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(i).alias(name) for i, name in enumerate(CONFLICTING_COLUMN_NAMES))
    )


EDGE_CASE_ROWS = (
    (1, None, None, None),
    (2, "", "xx", "web"),
    (3, " \t\r\n\v\f", "xx", None),
    (4, "one", None, "web"),
    (5, "ONE", "xx", "books"),
    (6, "no\u00a0break \x1c \x00 İß 😀 e\u0301 <|endoftext|>", "yy", "Web"),
    (7, generate_text(7, 40), "xx", "web"),
    (7, generate_text(7, 40), "xx", "web"),
    (7, generate_text(8, 40), "xx", "web"),
    (None, generate_text(7, 40), "xx", "web"),
    (None, generate_text(9, 40), "xx", None),
    (None, None, None, None),
    (-(2**62), generate_text(10, 40), "xx", "books"),
    (2**62, generate_text(10, 40), "xx", "books"),
    (8, generate_text(11, 60_000), "xx", "books"),
    (9, "z" * 200_000, "xx", "books"),
)
