"""Text corpus preparation for language-model training: filter, deduplicate, score, mix, tokenize and archive.

Operators read `doc_id` and `text` (plus `lang` or `source` where documented) and ignore all other columns,
regardless of name. Null text is treated as an empty string. Nothing else in the library depends on this package.
"""
