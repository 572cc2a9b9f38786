"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Documents are passed as DataFrames with an integer ``doc_id``
column and a ``text`` column. Operators preserve other input columns, but overwrite any that share a name with an
output column. Empty input produces an empty result with the usual schema.
"""
