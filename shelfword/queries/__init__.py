"""Predefined reports over a directory of catalog tables; each takes ``(spark, sf_dir)``.

The directory contains ``products``, ``feed_lines``, ``tsv_lines``, ``phrases`` and ``stop_words``
as Parquet. Reports have flat schemas, with word arrays joined by ", ". Reports that run a job
write its outputs to a scratch directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module contains unoptimised DuckDB reference queries for the matching report
module. The tests compare the Spark results against them.
"""
