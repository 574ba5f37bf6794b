"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with an integer ``doc_id`` and a string ``text``, both nullable.
Unless documented otherwise, an operator returns one row per input row, with all input columns plus new ones.
A new column replaces an input column of the same name, and empty input produces empty output.
"""
