"""The one-pass rebuild equals replaying one load per batch from an empty table."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from keelson.plans import job_applications as JA
from keelson.plans import pipeline as P
from keelson.plans.incremental import RunContext
from keelson.sources.tables import work_folder

from .made_up import DAYS, made_up_tables

RUN = RunContext(dt.datetime(2025, 1, 1), "tester", JA.SOURCE_TABLE)


def test_rebuild_equals_sequential_loads(spark, sf0001):
    folder = work_folder(spark, "made-up-tables")
    made_up_tables(spark, sf0001, folder)
    sequential = P.Warehouse(spark, folder, work_folder(spark))
    assert [P.load_job_applications(sequential, RUN).file_date for _ in range(4)] == [*DAYS, None]
    one_pass = P.Warehouse(spark, folder, work_folder(spark))
    P.rebuild_job_app(one_pass, RUN)
    rebuilt, lookups = one_pass.job_app(), one_pass.lookups()
    assert Counter(tuple(r) for r in rebuilt.collect()) == Counter(tuple(r) for r in sequential.job_app().collect())
    assert Counter(tuple(r) for r in lookups.collect()) == Counter(tuple(r) for r in sequential.lookups().collect())
    got = {r.JOB_APP_ID: r for r in rebuilt.collect()}
    assert set(got) == {"APP-A", "APP-B", "APP-C", "APP-D", "APP-E"}
    assert str(got["APP-A"].JOB_OFFR_BASE_AMT_LOCAL) == "150.0000"
    assert got["APP-D"].EU_WRK_ELIG_FLAG == 0
