"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardwatch.plans.workspace import fresh_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """Written as Parquet and read back, so that later steps neither repeat the work nor depend on any executor."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
