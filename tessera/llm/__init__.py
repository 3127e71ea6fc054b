"""Corpus preparation for language-model training: cleaning, deduplication, scoring and encoding.

Every operator takes a DataFrame with a text column and returns a DataFrame.
Work on texts runs in Arrow batches inside Spark tasks; counting, grouping and
ordering across documents is done by Spark.
"""
