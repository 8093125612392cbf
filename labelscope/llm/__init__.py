"""Operators for preparing text corpora: quality, language, near copies, tokens.

Every operator is a function from DataFrames to a DataFrame. Beside each one
stands a query function of ``(spark, data_dir)`` that applies it to a whole
corpus table with production settings.
"""
