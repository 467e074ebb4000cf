"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and return a reader of it.

    Cuts the lineage: later steps reread the files, also after executors are
    lost, instead of computing ``df`` again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
