"""LLM training data preparation: filtering, deduplication, formatting and tokenisation.

Nothing else in moodmill depends on this package.
"""
