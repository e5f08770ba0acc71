"""Predefined pipelines that run on an export: a folder with one Parquet dataset per table.

Every plan is a function of ``(spark, data_dir)`` that returns a DataFrame. The export is
read-only; plans that write data use a new folder under ``spark.checkpoint.dir``. The ``*_sql``
module next to each plan module defines equivalent DuckDB queries for the tests.
"""
