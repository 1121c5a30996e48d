"""Predefined plans that run the jobs and reports against a data directory.

Every public function takes a SparkSession and the directory described in ``sources.tables``, and returns a DataFrame.
A plan that runs a job gives it a new scratch directory under ``spark.checkpoint.dir``, processes all available input
and returns the job's stored output. Each ``*_SQL`` constant is the DuckDB reference query for the preceding plan; the
tests compare their results.
"""
