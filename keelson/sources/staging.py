"""Ingest delivered extract files into the staging table.

A delivery must carry exactly the declared columns (names compare ignoring
case).  Text values are kept as delivered; the two load columns must be valid
dates and timestamps.  Each delivery is published as one more committed part of the
staging table, partitioned by extract date, so readers see all of it or none
of it, and equality filters on the date prune to one folder per delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from keelson.plans import job_applications as JA
from keelson.plans.incremental import StopRequested, batch_stats
from keelson.sources.tables import TableStore

STATS = "SRC_FILE_DATE date, SRC_TBL_REC_CNT long, SRC_TBL_LOAD_DATETM timestamp_ntz, PART string"


class DeliveryRejected(ValueError):
    """The delivery does not match the declared staging schema."""


def check_columns(delivered: DataFrame) -> dict[str, str]:
    """Map each declared column to the delivered one; reject missing or extra columns."""
    by_fold = {}
    for c in delivered.columns:
        by_fold.setdefault(c.upper(), []).append(c)
    dup = [v for v in by_fold.values() if len(v) > 1]
    declared = {c.upper(): c for c in JA.STAGING_COLUMNS}
    missing = [c for k, c in declared.items() if k not in by_fold]
    extra = [v[0] for k, v in by_fold.items() if k not in declared]
    if dup or missing or extra:
        raise DeliveryRejected(f"missing columns {missing}, undeclared columns {extra}, repeated columns {dup}")
    return {c: by_fold[c.upper()][0] for c in JA.STAGING_COLUMNS}


def typed_delivery(delivered: DataFrame) -> DataFrame:
    """Delivered rows with declared names and types; invalid load columns fail the job."""
    names = check_columns(delivered)
    types = {f.name: f.dataType for f in delivered.schema.fields}
    cols = [F.col(names[c]).cast("string").alias(c) for c in JA.STAGING_TEXT_COLUMNS]
    d, t = F.col(names[JA.BATCH_COL]), F.col(names[JA.LOADED_COL])
    if isinstance(types[names[JA.BATCH_COL]], StringType):
        d = F.try_to_date(d, "yyyy-MM-dd")
    if isinstance(types[names[JA.LOADED_COL]], StringType):
        t = F.try_to_timestamp(t).cast("timestamp_ntz")
    d = F.when(d.isNull(), F.raise_error(F.lit(f"{JA.BATCH_COL} is missing or not a date"))).otherwise(d.cast("date"))
    t = F.when(t.isNull(), F.raise_error(F.lit(f"{JA.LOADED_COL} is missing or not a timestamp"))) \
        .otherwise(t.cast("timestamp_ntz"))
    return delivered.select(*cols, d.alias(JA.BATCH_COL), t.alias(JA.LOADED_COL))


def ingest(delivered: DataFrame, store: TableStore, table: str, delivery: str | None = None, stop_at: str | None = None) -> DataFrame:
    """Append a checked delivery to the staging table and return the table as stored.

    The column check runs before any write; value checks fail the write job, in
    which case no part is committed.  Each delivery is one committed part,
    partitioned by extract date; the table is every committed part.  A named ``delivery``
    is taken in once, however often it is sent; without a name, the same delivery
    ingested twice holds each row twice.  Rows are dealt out by date, large
    dates over several tasks, so that a delivery has few files.  ``stop_at`` stops as if the
    process died: when part of the rows are written ('rows'), or all of them ('stats').
    """
    typed = typed_delivery(delivered).hint("rebalance", JA.BATCH_COL)
    if delivery is None or not store.has_part(table, delivery):
        if stop_at == "rows":
            half = typed.where(F.pmod(F.hash(JA.RAW_KEY), F.lit(2)) == 0)
            half.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy(JA.BATCH_COL).parquet(
                store.next_path(table, delivery))
            raise StopRequested(stop_at)
        store.write(table, typed, partition_by=[JA.BATCH_COL], label=delivery)
    if stop_at == "stats":
        raise StopRequested(stop_at)
    record_stats(store, table)
    return store.read_appends(table, JA.STAGING_SCHEMA).select(*JA.STAGING_COLUMNS)


def record_stats(store: TableStore, table: str) -> DataFrame:
    """Row count and latest load time per extract date and stored part, so that loads need not scan staging for them.

    Parts that have none yet, such as that of an ingest that was stopped, get theirs now.
    """
    paths = {path.rpartition("/")[2]: path for path in store.parts(table)}
    recorded = store.read_appends(f"{table}_stats", STATS)
    known = set() if recorded is None else {r[0] for r in recorded.select("PART").distinct().collect()}
    for part in paths.keys() - known:
        rows = store.spark.read.schema(JA.STAGING_SCHEMA).parquet(paths[part])
        store.append(f"{table}_stats", batch_stats(rows, JA.BATCH_COL, JA.LOADED_COL).withColumn("PART", F.lit(part)).coalesce(1))
    recorded = store.read_appends(f"{table}_stats", STATS)
    return recorded.where(F.col("PART").isin(*paths)).groupBy("SRC_FILE_DATE").agg(
        F.sum("SRC_TBL_REC_CNT").alias("SRC_TBL_REC_CNT"), F.max("SRC_TBL_LOAD_DATETM").alias("SRC_TBL_LOAD_DATETM"))
