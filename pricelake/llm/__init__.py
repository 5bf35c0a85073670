"""Preparing text corpora for language-model training, as Spark jobs.

Nothing else in the library imports this subpackage.  Each module holds one
operator that takes and returns DataFrames; ``jobs`` applies them to a folder
of Parquet tables.
"""
