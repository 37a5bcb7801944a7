"""Helpers the operators share: reading a table, and writing intermediate rows once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.session import work_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def write_once(rows: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Rows written as Parquet to the session's shared checkpoint folder, and read back.

    Later steps read the files, so nothing before them is computed twice and a
    lost executor loses none of it. `options` are those of the Parquet writer.
    """
    folder = work_folder(rows.sparkSession, purpose)
    rows.write.options(**options).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
