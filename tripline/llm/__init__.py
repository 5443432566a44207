"""Preparation of text and vectors for language-model training, as Spark jobs.

Each module holds one operator with its own interface; ``queries`` applies them to the
tables of a data folder. Operators take and return DataFrames, keep all rows, and treat a
NULL text as an empty one.
"""
