"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames. Per-document work runs as
Arrow-batched functions on the text column, everything between documents as
Spark joins and aggregates. ``queries`` applies each operator to the tables of
one data folder.
"""
