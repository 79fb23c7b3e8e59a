"""Batch jobs that compose operators using the portfolio's columns, calendar and limits.

Each job takes ``(spark, data_dir)``, where ``data_dir`` contains one ``<table>.parquet`` per input, and
returns its main result. Jobs that persist audit artifacts also accept ``output_dir``, which defaults
to a new directory under ``spark.checkpoint.dir``.
"""
