"""Preparing text and vector corpora for language-model training.

Each module holds one operation as a function over DataFrames, and a ``*_job(spark, folder)``
function that applies it to a folder of Parquet tables.
"""
