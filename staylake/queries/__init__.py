"""Query entry points over a directory of Parquet exports. Each takes `(spark, data_dir)`.

These are thin wrappers that apply the library to the exports. Queries that persist tables write to a new directory
under `spark.checkpoint.dir`. Most have a matching `*_SQL` constant that computes the same result in DuckDB
SQL, in a single query rather than incrementally; the tests compare the two.
"""
