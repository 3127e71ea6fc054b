"""tessera: business analytics on large tables, written as Spark DataFrame jobs.

Sub-packages:

* ``sources``   - reading raw extracts (Parquet, CSV) and writing results.
* ``functions`` - Column expressions: text cleaning, recoding, parsing, rounding.
* ``operators`` - reusable table operators: relational helpers, ordering,
  aggregation, profiling, cleaning, sampling, statistics, feature treatment,
  models and model evaluation.
* ``plans``     - the end-to-end analyses built from the operators: grocery
  store-brand pricing, market selection, household segments, hospital
  readmission risk and cooperate/defect game scoring.
* ``streaming`` - incremental versions of the store-brand share and the game
  standings over Structured Streaming.
"""

__version__ = "0.1.0"
