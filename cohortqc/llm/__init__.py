"""Operators that turn a raw text corpus into training data.

Each module holds one operator as functions on DataFrames; ``queries`` applies them to a
folder of tables. Nothing else in the library imports this package.

Unless a docstring says otherwise, operators read the columns ``doc_id`` and ``text`` and
ignore any others, a null text counts as empty, and rows that repeat a ``doc_id`` count as
copies of one document.
"""
