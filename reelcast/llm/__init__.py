"""Operators that prepare text corpora for training language models.

They take a table of documents with an integer `doc_id` and a string `text`. Unless documented
otherwise, null text is treated as empty, every row counts as a document even if its id is null or
duplicated, an empty input produces an empty result, and an output column overwrites any input column
of the same name.
"""
