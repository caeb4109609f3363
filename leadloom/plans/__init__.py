"""Standard analyses that run on a folder of input tables.

Each analysis is a function of `(spark, folder)` that sets the business parameters and returns a DataFrame.
Published tables are written to a new folder under `spark.leadloom.outputFolder`, or a scratch folder if it is unset.
The `*_sql` modules contain equivalent DuckDB queries, which the tests use to compute expected results.
"""
