"""Reading corpora and keeping intermediate tables where every executor finds them."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from millsense.session import shared_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table of the folder."""
    return spark.read.parquet(posixpath.join(tables_dir, f"{name}.parquet"))


def new_folder(spark: SparkSession, name: str) -> str:
    """The address of a folder below ``spark.checkpoint.dir`` that nothing else uses."""
    return shared_dir(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder below ``spark.checkpoint.dir`` and read it back.

    Later steps start from the written files, so a lost executor costs at most
    the tasks that were running, and nothing before this point is computed twice.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
