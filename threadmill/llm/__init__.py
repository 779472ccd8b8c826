"""Preparation of training text: language, tokens, packing, near duplicates, chat format,
quality, language-model scores, vector search, repeated lines, secrets, hard negatives,
periodic runs and stored token ids.

Each module holds one operator over DataFrames and a job function of
(spark, data_dir) that applies it to a whole landed table.
"""
