"""Operators that prepare text documents for training language models.

Each module holds one operator as a function from DataFrames to a DataFrame,
and the query that applies it to the ``documents`` or ``pages`` table. Work on
whole texts runs over Arrow batches inside Spark tasks; everything that relates
documents to each other is a Spark join or aggregation.
"""
