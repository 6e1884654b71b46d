"""Replay of past deliveries, month by month, as the monthly load would have taken them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.plans import job_applications as JA
from keelson.plans.incremental import RunContext, StopRequested
from keelson.plans.pipeline import STAGING, Warehouse, catch_up
from keelson.sources.staging import ingest

REPLAYED = ("DELIVERY_MONTH date, SourceExtractedDate date, STAGED_ROWS long, OUTCOME string, "
            "RecordsInserted long, RecordsUpdated long")


def replay_deliveries(wh: Warehouse, run: RunContext, extract: DataFrame, stop_at: str | None = None) -> DataFrame:
    """Take in the rows of each calendar month of load time, oldest first, and load what is pending after each.

    With ``stop_at``, the first ingest of every month stops there (see ``ingest``) and the
    delivery is sent again.  Returns a row per month and extract date that its load tried,
    with the date's rows then in staging.  Late rows make their date pending again, so a
    date can come up in several months; a failing date comes up until it is mended.
    """
    month = F.trunc(JA.LOADED_COL, "month")
    report = []
    for first in sorted(r[0] for r in extract.select(month).distinct().collect()):
        after = F.add_months(F.lit(first), 1).cast("timestamp_ntz")
        delivery = extract.where((F.col(JA.LOADED_COL) >= F.lit(first).cast("timestamp_ntz")) & (F.col(JA.LOADED_COL) < after))
        name = f"{first:%Y%m}"
        if stop_at is not None:
            try:
                ingest(delivery, wh.store, STAGING, name, stop_at)
            except StopRequested:
                pass  # sent again below
        ingest(delivery, wh.store, STAGING, name)
        done = catch_up(wh, run)
        staged = {r[0]: r[1] for r in wh.stats().collect()}
        report += [(first, r.file_date, staged[r.file_date], *(("failed", None, None) if r.error else ("loaded", r.inserted, r.updated)))
                   for r in done]
    return wh.spark.createDataFrame(report, REPLAYED)
