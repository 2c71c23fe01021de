"""Operators that turn web pages and documents into training data for language models.

``main_text``          article extraction from web pages using minimum cut
``warc``               web archives; ``capture_index`` merges their captures into histories
``language``           language identification using rank-order profiles
``near_duplicates``    near-duplicate detection using min-max hashing
``secret_scan``        credential detection using patterns and a conditional random field
``bpe``                speculative byte-pair encoding with verification, and decoding
``packing``            sequence packing with low padding, using non-negative least squares
``token_store``        token id storage in Parquet, optimized for selective reads
``bm25``               exact text search with block-max WAND
``permutation_index``  approximate nearest neighbour search over embeddings
``jobs``               jobs that run each operator on a directory of tables

Nothing else in the library depends on this package.
"""
