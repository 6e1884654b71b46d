"""Shared scratch storage: intermediate results that survive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keelson.sources.tables import work_folder


def written(frame: DataFrame) -> DataFrame:
    """The same rows, computed once and read back from the session's shared checkpoint folder."""
    path = work_folder(frame.sparkSession, "corpus")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
