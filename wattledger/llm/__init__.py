"""Operators that prepare a text corpus for training language models.

Operators take and return DataFrames. Documents have the columns ``doc_id`` and ``text``, plus ``lang``
or ``source`` where an operator requires them. Nothing else in the library depends on this package.
"""
