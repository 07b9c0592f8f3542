"""Training data preparation for language models: filtering, deduplication, tokenization and search.

Nothing else in the library depends on this package.
"""
