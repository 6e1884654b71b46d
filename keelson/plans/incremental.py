"""Incremental loading: which batch is pending, and how a load is logged.

A date of the staging table is pending for a target when the control table
has no row for it, the row is flagged for reprocessing, or staging holds rows
loaded after the recorded load time.  Everything here works on per-date
statistics of staging (a row per extract date), so the driver only ever sees
batch metadata.
"""

from __future__ import annotations

import datetime as dt
import traceback
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

from keelson.functions.cleanse import fold

NEW, REPROCESS, LATE = "new", "reprocess", "late rows"

LOG_SCHEMA = StructType([
    StructField("TASK_NAME", StringType()),
    StructField("SRC_FILE_DATE", DateType()),
    StructField("EventName", StringType()),
    StructField("EVENT_SQL_STATEMENT", StringType()),
    StructField("Message", StringType()),
    StructField("EVENT_TIME", TimestampNTZType()),
    StructField("RecordsAffected", LongType()),
    StructField("RecordsInserted", LongType()),
    StructField("RecordsUpdated", LongType()),
])


def ntz(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


@dataclass(frozen=True)
class RunContext:
    """Values captured once per run and stamped on every row it writes."""

    run_time: dt.datetime
    login: str
    source_table: str

    @property
    def time_col(self) -> Column:
        return ntz(self.run_time)

    @property
    def login_col(self) -> Column:
        return F.lit(self.login)


def batch_stats(staging: DataFrame, date_col: str, loaded_col: str) -> DataFrame:
    """Per extract date: all rows and the latest staging load time."""
    return staging.groupBy(F.col(date_col).alias("SRC_FILE_DATE")).agg(
        F.count(F.lit(1)).alias("SRC_TBL_REC_CNT"),
        F.max(loaded_col).alias("SRC_TBL_LOAD_DATETM"),
    )


def control_state(control: DataFrame, source: str) -> DataFrame:
    """Control rows of one source reduced to one row per folded target and date."""
    return (
        control.where(fold(F.col("SRC_TBL_NAME")) == fold(F.lit(source)))
        .groupBy(fold(F.col("TARGET_TBL_NAME")).alias("_t"), F.col("SRC_FILE_DATE"))
        .agg(
            F.max(F.coalesce(F.col("REPROCESS_FLAG"), F.lit(0)) == 1).alias("_flag"),
            F.min("SRC_TBL_LOAD_DATETM").alias("_recorded"),
            F.max(F.col("SRC_TBL_LOAD_DATETM").isNull()).alias("_recorded_null"),
        )
    )


def pending_dates(stats: DataFrame, control: DataFrame, targets: Sequence[str], source: str) -> DataFrame:
    """Every pending (target, date) with its reason and batch statistics.

    Columns: ``TARGET_TBL_NAME, SRC_FILE_DATE, REASON, SRC_TBL_REC_CNT,
    SRC_TBL_LOAD_DATETM, RECORDED_LOAD`` (the recorded load time, NULL if none).
    """
    grid = stats.withColumn("TARGET_TBL_NAME", F.explode(F.array(*[F.lit(t) for t in targets])))
    state = control_state(control, source)
    j = grid.join(
        state,
        (fold(grid["TARGET_TBL_NAME"]) == state["_t"]) & (grid["SRC_FILE_DATE"] == state["SRC_FILE_DATE"]),
        "left",
    ).select(grid["*"], state["_t"], "_flag", "_recorded", "_recorded_null")
    reason = (
        F.when(F.col("_t").isNull(), F.lit(NEW))
        .when(F.col("_flag"), F.lit(REPROCESS))
        .when(F.col("_recorded_null") | (F.col("SRC_TBL_LOAD_DATETM") > F.col("_recorded")), F.lit(LATE))
    )
    return j.select(
        "TARGET_TBL_NAME", "SRC_FILE_DATE", reason.alias("REASON"), "SRC_TBL_REC_CNT", "SRC_TBL_LOAD_DATETM",
        F.when(F.col("_recorded_null"), F.lit(None)).otherwise(F.col("_recorded")).alias("RECORDED_LOAD"),
    ).where(F.col("REASON").isNotNull())


def pending_batch(stats: DataFrame, control: DataFrame, target: str, source: str) -> DataFrame:
    """The oldest pending date of one target, or no row."""
    return (
        pending_dates(stats, control, [target], source)
        .orderBy("SRC_FILE_DATE")
        .limit(1)
        .select("TARGET_TBL_NAME", "SRC_FILE_DATE", "SRC_TBL_REC_CNT", "SRC_TBL_LOAD_DATETM")
    )


@dataclass(frozen=True)
class Batch:
    """Metadata of one batch as the driver sees it."""

    file_date: dt.date
    rows: int
    loaded_at: dt.datetime | None


def pending_map(stats: DataFrame, control: DataFrame, targets: Sequence[str], source: str) -> dict[str, list[Batch]]:
    """Pending batches per target, oldest first (batch metadata only)."""
    out: dict[str, list[Batch]] = {t: [] for t in targets}
    rows = pending_dates(stats, control, targets, source).collect()
    for r in sorted(rows, key=lambda r: r["SRC_FILE_DATE"]):
        out[r["TARGET_TBL_NAME"]].append(Batch(r["SRC_FILE_DATE"], int(r["SRC_TBL_REC_CNT"]), r["SRC_TBL_LOAD_DATETM"]))
    return out


def stats_for(stats: DataFrame, file_date: dt.date) -> Batch:
    """Metadata of one date (zero rows if staging has none)."""
    rows = stats.where(F.col("SRC_FILE_DATE") == F.lit(file_date)).collect()
    if not rows:
        return Batch(file_date, 0, None)
    return Batch(file_date, int(rows[0]["SRC_TBL_REC_CNT"]), rows[0]["SRC_TBL_LOAD_DATETM"])


class LoadFailed(RuntimeError):
    """A load failed; ``task`` has logged it."""

    def __init__(self, message: str, task: str | None = None):
        super().__init__(message)
        self.task = task


@dataclass
class EventBuffer:
    """Log events of one run, written together as one append."""

    rows: list[tuple] = field(default_factory=list)
    last: dt.datetime | None = None

    def clock(self) -> dt.datetime:
        now = dt.datetime.now()
        if self.last is not None and now < self.last:
            now = self.last
        self.last = now
        return now

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, LOG_SCHEMA)


class TaskLog:
    """START/END/ERROR/FAILED events of one task and file date."""

    def __init__(self, buffer: EventBuffer, task: str, file_date: dt.date | None):
        self.buffer, self.task, self.file_date = buffer, task, file_date

    def event(self, name: str, statement: str, message: str = "", affected: int = 0,
              inserted: int = 0, updated: int = 0) -> None:
        self.buffer.rows.append((self.task, self.file_date, name, statement, message, self.buffer.clock(),
                                 int(affected), int(inserted), int(updated)))

    def error(self, statement: str, error: Exception | str) -> None:
        """Log an error with its full text."""
        text = error if isinstance(error, str) else "".join(traceback.format_exception(error))
        self.event("ERROR", statement, text)


class StopRequested(RuntimeError):
    """Raised by a stop hook to simulate a load interrupted at a given point."""
