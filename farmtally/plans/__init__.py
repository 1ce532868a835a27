"""Batch jobs that apply operators to input tables, write any required outputs and return a DataFrame.

Most take a SparkSession and a ``data_dir`` containing the input tables. Jobs that write output also take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``sql`` directory contains
the equivalent SQL query for each job's result with default parameters.
"""
