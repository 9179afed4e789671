"""Text preprocessing for language model training: filtering, deduplication, redaction, tokenization and packing.

Each module implements one DataFrame transformation, and :mod:`tillhouse.llm.jobs` runs them on a data
directory. :mod:`tillhouse.llm.kernels` contains the executor-side logic that processes one bounded batch of rows.

Nothing else in the library depends on this package.
"""
