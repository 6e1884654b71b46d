"""Structured Streaming jobs over the staging extract.

Every stream uses ``foreachBatch`` with a sink keyed by the micro-batch ID:
a replayed micro-batch overwrites its own output folder instead of adding to
it, and the stream's checkpoint (its progress record) lives in the warehouse,
so a restarted stream resumes where it stopped and never counts a row twice.

* ``profile_stream`` keeps per-date staging profiles: each micro-batch stores
  its distinct rows (a fingerprint per row with its multiplicity), and the
  profile is an aggregation over everything stored.
* ``late_rows_stream`` stores rows that arrive after their date was loaded.
* ``lookup_stream`` adds each micro-batch's new names to the lookups.
* ``job_app_stream`` takes each micro-batch into the warehouse's staging table and
  keeps JOB_APP as loading all rows read so far would leave it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.cleanse import clean, row_fingerprint
from keelson.operators import lookups as LK
from keelson.plans import job_applications as JA
from keelson.plans import pipeline as P
from keelson.plans.incremental import Batch, RunContext, pending_map
from keelson.plans.pipeline import app_key
from keelson.sources.staging import ingest
from keelson.sources.tables import cut_lineage


def extract_stream(spark: SparkSession, folder: str, file_glob: str = "*", files_per_trigger: int | None = 1) -> DataFrame:
    """Delivered extract files in ``folder`` (matching ``file_glob``) read as a stream.

    ``files_per_trigger=None`` takes all files that are there as one micro-batch.
    """
    reader = spark.readStream.schema(JA.STAGING_SCHEMA).option("pathGlobFilter", file_glob)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def _run(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None]) -> None:
    """Drain everything available through ``handler`` and wait for the end."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _part(root: str, name: str, batch_id: int) -> str:
    return f"{root}/{name}/batch-{batch_id:010d}"


def _parts(spark: SparkSession, folder: str) -> DataFrame:
    """Every micro-batch part stored below ``folder``."""
    return spark.read.option("recursiveFileLookup", "true").parquet(folder)


# ---------------------------------------------------------------- profile
def fingerprint() -> F.Column:
    """Fingerprint of a row's 39 staging values."""
    return row_fingerprint(JA.STAGING_COLUMNS)


def profile_stream(stream: DataFrame, root: str) -> DataFrame:
    """Run the stream to the end and return the per-date staging profile."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy(JA.BATCH_COL, fingerprint().alias("_fp"), app_key().alias("_key"), JA.LOADED_COL)
         .agg(F.count(F.lit(1)).alias("_m"))
         .write.mode("overwrite").parquet(_part(root, "profile", batch_id)))

    _run(stream, f"{root}/_checkpoints/profile", handle)
    spark = stream.sparkSession
    parts = _parts(spark, f"{root}/profile")
    rows = parts.groupBy(JA.BATCH_COL, "_fp", "_key", JA.LOADED_COL).agg(F.sum("_m").alias("_m"))
    return rows.groupBy(JA.BATCH_COL).agg(
        F.sum("_m").cast("long").alias("ROW_COUNT"),
        F.count_distinct("_key").cast("long").alias("KEY_COUNT"),
        F.sum(F.when(F.col("_key").isNull(), F.col("_m")).otherwise(0)).cast("long").alias("NULL_KEY_ROWS"),
        (F.sum("_m") - F.count(F.lit(1))).cast("long").alias("REPEAT_ROWS"),
        F.min(JA.LOADED_COL).alias("FIRST_LOADED"),
        F.max(JA.LOADED_COL).alias("LAST_LOADED"),
    )


# ------------------------------------------------------------- late rows
def late_rows_stream(stream: DataFrame, control: DataFrame, root: str) -> DataFrame:
    """Run the stream to the end and return late rows per loaded date.

    The control rows of JOB_APP are joined to every micro-batch; only late rows are stored.
    """
    recorded = (
        control.where((F.col("TARGET_TBL_NAME") == JA.TARGET_TABLE) & (F.col("SRC_TBL_NAME") == JA.SOURCE_TABLE)
                      & F.col("SRC_TBL_LOAD_DATETM").isNotNull())
        .select(F.col("SRC_FILE_DATE").alias(JA.BATCH_COL), F.col("SRC_TBL_LOAD_DATETM").alias("RECORDED_LOAD"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.join(recorded, JA.BATCH_COL)
         .where(F.col(JA.LOADED_COL) > F.col("RECORDED_LOAD"))
         .select(JA.BATCH_COL, JA.LOADED_COL, F.upper(clean(JA.RAW_KEY)).alias("_key"), "RECORDED_LOAD")
         .write.mode("overwrite").parquet(_part(root, "late", batch_id)))

    _run(stream, f"{root}/_checkpoints/late", handle)
    late = _parts(stream.sparkSession, f"{root}/late")
    return late.groupBy(JA.BATCH_COL).agg(
        F.count(F.lit(1)).cast("long").alias("LATE_ROWS"),
        F.count_distinct("_key").cast("long").alias("LATE_KEYS"),
        F.min(JA.LOADED_COL).alias("FIRST_LATE"),
        F.max(JA.LOADED_COL).alias("LAST_LATE"),
        F.max("RECORDED_LOAD").alias("RECORDED_LOAD"),
    )


# ---------------------------------------------------------------- lookups
def lookup_stream(stream: DataFrame, wh: P.Warehouse, run: RunContext, root: str) -> DataFrame:
    """Run the stream to the end, adding each new name once; return all members.

    A replayed micro-batch finds its names already present, so restarts never
    add a member twice.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        names = P.batch_names(batch).persist()
        try:
            members = wh.lookups()
            numbered = cut_lineage(LK.assign_ids(LK.new_members(names, members), members))
            for table in [r[0] for r in numbered.select(LK.LOOKUP).distinct().collect()]:
                merged = LK.merge_insert_only(wh.lookup(table), numbered.where(F.col(LK.LOOKUP) == table),
                                              run.time_col, run.login_col, table)
                wh.store.write(P.lookup_table_name(table), merged)
        finally:
            names.unpersist()

    _run(stream, f"{root}/_checkpoints/lookups", handle)
    out = None
    for spec in JA.LOOKUPS:
        m = LK.with_name_key(wh.lookup(spec.table))
        out = m if out is None else out.unionByName(m)
    return out


# ---------------------------------------------------------------- job_app
def job_app_stream(stream: DataFrame, wh: P.Warehouse, run: RunContext) -> list[P.LoadResult]:
    """Run everything available through the stream, keeping JOB_APP current with all rows read so far.

    After each micro-batch JOB_APP is what one catch-up from the tables that ``wh`` was opened
    on makes of these rows, however they are grouped.  Dates that come after all applied
    ones are merged on top.  More rows for an applied or older date make the stream start
    over from those tables, so that newer dates still win and control counts no date
    twice; so does a restart.  A failing date is left out with all later ones and
    logged, and reading goes on.  Returns the state of each date that was tried.
    """
    state: dict[dt.date, P.LoadResult] | None = None

    def handle(batch: DataFrame, batch_id: int) -> None:
        nonlocal state
        ingest(batch, wh.store, P.STAGING, delivery=f"batch{batch_id}")
        touched = {r[0] for r in batch.select(JA.BATCH_COL).distinct().collect()}
        if state:
            last = max(state)
            if min(touched, default=last) > last:
                if not state[last].error:
                    todo = [b for b in _pending(wh, wh.control(), run) if b.file_date in touched]
                    state |= {r.file_date: r for r in P.load_batches(wh, run, todo)}
                return
        state = {r.file_date: r for r in _start_over(wh, run)}

    _run(stream, f"{wh.store.root}/_checkpoints/job_app", handle)
    return [] if state is None else [state[d] for d in sorted(state)]


def _pending(wh: P.Warehouse, control: DataFrame, run: RunContext) -> list[Batch]:
    return pending_map(wh.stats(), control, [JA.TARGET_TABLE], run.source_table)[JA.TARGET_TABLE]


def _start_over(wh: P.Warehouse, run: RunContext) -> list[P.LoadResult]:
    """Load all pending staging rows into the tables that the warehouse was opened on."""
    given = wh.store.initial
    for name in (P.CONTROL, *[P.lookup_table_name(s.table) for s in JA.LOOKUPS]):
        if wh.store.current_path(name):
            wh.store.write(name, given[name]())
    done = P.load_batches(wh, run, _pending(wh, given[P.CONTROL](), run), onto=given[P.JOB_APP]())
    if all(r.error for r in done) and wh.store.current_path(P.JOB_APP):
        wh.store.write(P.JOB_APP, given[P.JOB_APP]())
    return done
