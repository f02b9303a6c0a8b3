"""Text corpus preparation for language-model training: filtering, deduplication, mixing, formatting and packing.

Nothing else in Quotemart depends on this package.
"""
