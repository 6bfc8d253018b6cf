"""Operators that prepare text for training language models.

Each module holds one operator as functions of DataFrames and a thin query
function of (spark, tables_dir) that applies it to the stored ``documents``
(or ``conversations``) table and reports its decision per document.
"""
