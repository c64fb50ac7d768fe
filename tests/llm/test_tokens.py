import itertools
import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from athlytics.llm.bpe_vocabulary import default_tokenizer_file, read_vocabulary
from athlytics.llm.merge_transducer import MergeTransducer
from athlytics.llm.queries import token_counts
from athlytics.llm.tokens import CompiledTokenizer, count_tokens
from tests.comparing import assert_same_rows

FRAGMENTS = [
    *" \n\t'srvelLd1²!=-é漢😀\u00a0\x85\x1c\x00\u0301",
    "  ",
    " the",
    "aaa",
    "<|endoftext|>",
    "<|",
    "|>",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(default_tokenizer_file()))


@pytest.fixture(scope="module")
def compiled():
    return CompiledTokenizer(read_vocabulary(default_tokenizer_file()))


def assert_same_tokens(tokenizer, reference, texts):
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids, counts = tokenizer.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected
    assert tokenizer.count(pa.array(texts)).tolist() == list(map(len, expected))


def reference_token_counts(reference, rows):
    texts = [(row[0], row[1] or "") for row in rows]
    return [
        (
            doc_id,
            len(text.encode()),
            len(reference.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in texts
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
    )
)
def test_matches_reference_on_arbitrary_text(compiled, library, texts):
    assert_same_tokens(compiled, library, texts)


def test_matches_reference_on_pretokenizer_character_class_combinations(
    compiled, library
):
    assert_same_tokens(
        compiled,
        library,
        list(map("".join, itertools.product(" \n1!'asrel", repeat=5))),
    )


def test_matches_reference_on_concatenated_tokens_and_repeated_characters(
    compiled, library
):
    rng = random.Random(0)
    concatenated = [
        library.decode(rng.choices(range(50_256), k=4)).replace(" ", "", 2)
        for _ in range(5000)
    ]
    assert_same_tokens(
        compiled,
        library,
        concatenated + [char * n for char in "a-=. \n0é" for n in range(1, 140)],
    )


def test_state_cache_eviction_does_not_change_tokens(library):
    vocabulary = read_vocabulary(default_tokenizer_file())
    tokenizer = CompiledTokenizer(vocabulary)
    text = library.decode(random.Random(1).choices(range(50_256), k=2000))
    for max_states in (20, 400):
        tokenizer.merger = MergeTransducer(vocabulary, max_states)
        assert_same_tokens(
            tokenizer, library, [text, "".join(filter(str.isalpha, text))]
        )
        assert len(tokenizer.merger.states) <= max_states


def test_ignores_unreachable_merges(tmp_path):
    config = json.loads(default_tokenizer_file().read_text())
    merges = [["b", "c"], ["a", "b"], ["ab", "c"]]
    tokens = [token for token in config["model"]["vocab"] if len(token) == 1] + list(
        map("".join, merges)
    )
    config["model"] |= {
        "vocab": {token: token_id for token_id, token in enumerate(tokens)},
        "merges": merges,
    }
    path = tmp_path / "small.json"
    path.write_text(json.dumps(config | {"added_tokens": []}))
    assert_same_tokens(
        CompiledTokenizer(read_vocabulary(path)),
        Tokenizer.from_file(str(path)),
        ["abc abd ababc"],
    )


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="no plain byte-level"):
        read_vocabulary(default_tokenizer_file().with_name("word_bpe_49k.json"))


def test_handles_edge_case_rows(library, odd_docs, odd_rows):
    assert_same_rows(count_tokens(odd_docs), reference_token_counts(library, odd_rows))


def test_query_matches_reference(spark, library, sample_tables, sample_rows):
    expected = [
        (*row, row[2] > 1024) for row in reference_token_counts(library, sample_rows)
    ]
    assert_same_rows(token_counts(spark, sample_tables), expected)
