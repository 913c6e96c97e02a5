"""Text corpus preparation for language-model training: filtering, deduplication, tokenization.

Nothing else in the library depends on this subpackage.
"""
