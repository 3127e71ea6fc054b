"""End-to-end analyses composed from the operators.

Each analysis module exposes pure functions over DataFrames plus thin job
functions of ``(spark, base_dir)`` that read the raw tables from ``base_dir``
and return the result DataFrame.
"""
