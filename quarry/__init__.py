"""quarry: DataFrame-in, DataFrame-out analytics jobs on PySpark.

Sub-packages:

* ``sources``   – schema-checked readers of the raw tables, cleaning with
  quarantine, and table sinks.
* ``functions`` – column expressions shared by the jobs (rounding, parsing,
  JSON schemas).
* ``operators`` – reusable relational and statistical operators (top-k,
  co-occurrence counts, item similarity, profiles, weight of evidence, ...).
* ``plans``     – the jobs themselves: one function per query, taking a
  ``SparkSession`` and the folder of input tables.
* ``streaming`` – the Structured Streaming job over the install log.
"""

__all__ = ["session"]
