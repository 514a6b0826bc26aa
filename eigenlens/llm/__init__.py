"""Text preprocessing for language model training: filtering, scanning, deduplication, tokenization and chat formats.

Nothing else in the library depends on this subpackage.
"""
