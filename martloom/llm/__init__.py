"""Operators that turn a raw text corpus into training data. The rest of the library does not depend on them.

Unless documented otherwise, operators take documents with an integer ``doc_id`` and a ``text`` column.
"""
