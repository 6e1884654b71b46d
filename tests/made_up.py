"""Small delivered tables with invented rows, built from one delivered row as a template."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from keelson.plans import job_applications as JA

DAYS = [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)]


def made_up_tables(spark, sf0001, folder, make_rows=None):
    """Tables with invented extract rows; `make_rows(row)` lists them, by default three batches."""
    template = spark.read.parquet(f"{sf0001}/job_app_extract.parquet").where(F.col("OfferBase").isNotNull()).limit(1)
    t = template.collect()[0].asDict()
    t.update(OfferOptions="5", SrcAvenueValue="1", CreatedDateTime="2024-01-02", OfferBonus=None, OfferSigningBonus=None)

    def row(key, day, **changes):
        r = dict(t, ApplicationID=key, SourceExtractedDate=day,
                 LoadedAt=dt.datetime.combine(day, dt.time(6, 0)), **changes)
        return tuple(r[c] for c in JA.STAGING_COLUMNS)

    rows = three_batches(row) if make_rows is None else make_rows(row)
    spark.createDataFrame(rows, JA.STAGING_SCHEMA).write.parquet(f"{folder}/job_app_extract.parquet")
    for name in ("lookup_member", "src_sys", "sub_src_sys", "src_sys_sub_src_sys"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    for name in ("job_app", "etl_control", "etl_execution_log"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")


def three_batches(row):
    return [
        row("APP-A", DAYS[0], OfferBase="100.00", CandidateID="CAND-1"),
        row(" app-a ", DAYS[1], OfferBase="100.00", CandidateID="cand-1"),  # case only: no change
        row("APP-A", DAYS[2], OfferBase="150.00", CandidateID="CAND-1"),                                          # change
        row("APP-B", DAYS[0], RARSTATUS="Open"),
        row("APP-B", DAYS[1], RARSTATUS="Brand New Status"),                                # new lookup name
        row("APP-B", DAYS[2], RARSTATUS="Open"),                                            # back again
        row("APP-C", DAYS[1]),
        row("APP-D", DAYS[0], EUWorkEligibility=None),
        row("APP-D", DAYS[1], EUWorkEligibility="No"),                                      # NULL -> 0: no change
        row("APP-D", DAYS[2], EUWorkEligibility="No", OfferBase="1.00"),                     # change
        row("APP-E", DAYS[0]), row("APP-E", DAYS[0]),                                       # exact repeat
        row("  ", DAYS[0]),                                                                 # blank key, set aside
    ]
