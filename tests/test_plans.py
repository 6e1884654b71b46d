"""Physical plans: pushed-down batch filters, broadcast lookups, no Python per row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from keelson.operators import lookups as LK
from keelson.plans import job_applications as JA
from keelson.plans import reports as R
from keelson.plans.pipeline import prepare_batch


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_filter_reaches_the_scan(spark, sf001):
    staging = spark.read.parquet(f"{sf001}/job_app_extract.parquet")
    p = plan(R.cleansed(staging, JA.DATE_SPECS, dt.date(2023, 10, 31)))
    assert "PushedFilters: [IsNotNull(SourceExtractedDate), EqualTo(SourceExtractedDate" in p


def test_prepare_broadcasts_lookups_and_stays_on_the_jvm(spark, sf001):
    staging = spark.read.parquet(f"{sf001}/job_app_extract.parquet")
    members = spark.read.parquet(f"{sf001}/lookup_member.parquet")
    batch = staging.where(F.col(JA.BATCH_COL) == F.lit(dt.date(2023, 10, 31)))
    p = plan(prepare_batch(batch, members, (1, 1)))
    assert p.count("BroadcastHashJoin") >= len(JA.LOOKUPS)
    assert "EvalPython" not in p and "PythonUDF" not in p


def test_report_reads_only_needed_columns(spark, sf001):
    job_app = spark.read.parquet(f"{sf001}/job_app.parquet")
    p = plan(R.base_pay_by_currency(job_app))
    assert "ReadSchema: struct<JOB_OFFR_SAL_CURRN_CODE:string,JOB_OFFR_BASE_AMT_LOCAL:decimal(19,4)>" in p


def test_size_of_a_lookup_decides_how_it_is_joined(spark, sf001):
    staging = spark.read.parquet(f"{sf001}/job_app_extract.parquet")
    members = spark.read.parquet(f"{sf001}/lookup_member.parquet")
    df = LK.lookup_enrich(staging, JA.LOOKUPS, members)
    assert "strategy=broadcast" not in df._jdf.queryExecution().optimizedPlan().toString()
