"""Access to the tables in a data directory, each a Parquet file or directory named ``<table>.parquet``.

``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality``, and ``embeddings`` has
``vec_id`` and ``embedding``. Additional columns are allowed.
"""

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
