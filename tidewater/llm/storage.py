"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewater.session import new_scratch_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back, so that later steps never repeat it."""
    path = new_scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_width(df: DataFrame) -> int:
    """The cluster's number of shuffle partitions, which its operators fit to the input."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
