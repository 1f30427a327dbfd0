"""Text preprocessing for language model training.

Tokenization: ``byte_bpe``, ``token_counts``, ``packing``. Deduplication: ``simhash_dedup``,
``fingerprints``, ``repeats``. Quality: ``language_id``, ``language_model``. In addition,
``top_k`` searches embeddings, and ``warc`` and ``revisits`` read web archives. ``jobs`` applies the
operators to the tables in a directory. Nothing else in the library depends on this package.

Unless an operator documents otherwise, null text is treated as an empty string, invalid UTF-8 is
decoded as U+FFFD, duplicate rows are processed independently, empty input gives empty output, and
an output column overwrites an input column of the same name.
"""
