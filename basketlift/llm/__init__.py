"""Preparing text for language-model training: cleaning, scoring, removing duplicates, mixing and formatting.

Nothing else in the library depends on this package. Its tasks import it, so it must be installed on the executors.
"""
