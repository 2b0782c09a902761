"""Operators that turn a corpus into training data for language models.

Nothing else in the library depends on this package. Per-document operators add columns to their
input, so filtering on the results does not require a join. Existing columns with the same names
are replaced.
"""
