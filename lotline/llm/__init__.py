"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function on DataFrames with its own
parameters, and a thin job ``(spark, data_dir) -> DataFrame`` that applies it
to a whole table of a dataset folder. Nothing else in the library imports
this subpackage.
"""
