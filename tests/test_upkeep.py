"""Repair, withdrawal and erasure on invented applications, stops included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keelson.plans import pipeline as P
from keelson.plans import upkeep as U
from keelson.plans.incremental import Batch, RunContext, StopRequested
from keelson.sources.staging import ingest
from keelson.sources.tables import read_table, work_folder

from .made_up import DAYS, made_up_tables

RUN = RunContext(dt.datetime(2025, 2, 1), "tester", "WDJobApplicationExtract")


def extract(row):
    return [
        row("APP-A", DAYS[0], OfferBase="1.00", CandidateID="c1"), row("APP-A", DAYS[1], OfferBase="2.00", CandidateID="C1 "),
        row("APP-B", DAYS[1], OfferBase="3.00", CandidateID="c2"),
        row("APP-C", DAYS[0], OfferBase="4.00", CandidateID="c3"),
        row("APP-D", DAYS[0], OfferBase="bad", CandidateID=None), row("APP-D", DAYS[1], OfferBase="5.00", CandidateID=None),
    ]


@pytest.fixture(scope="module")
def tables(spark, sf0001, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("upkeep"))
    made_up_tables(spark, sf0001, folder, extract)
    return folder


@pytest.fixture
def wh(spark, tables):
    """A warehouse in which both dates count as loaded, and APP-A and a row of another system are in the application table."""
    wh = P.Warehouse(spark, tables, work_folder(spark))
    P.merge_control(wh, [("JOB_APP", Batch(d, 3, dt.datetime.combine(d, dt.time(7)))) for d in DAYS[:2]], RUN)
    return wh


def pay(frame) -> dict:
    return {(r.JOB_APP_ID, r.JOB_APP_SRC_SYS_ID): None if r.JOB_OFFR_BASE_AMT_LOCAL is None else float(r.JOB_OFFR_BASE_AMT_LOCAL)
            for r in frame.collect()}


def test_repair_then_withdraw_a_date(wh):
    system = P.system_ids(wh)[0]
    assert pay(U.repair_job_app(wh, RUN)) == {(k, system): v for k, v in (("APP-A", 2), ("APP-B", 3), ("APP-C", 4), ("APP-D", 5))}
    versions = wh.store.version_count(P.JOB_APP)
    U.repair_job_app(wh, RUN)
    assert wh.store.version_count(P.JOB_APP) == versions  # a second repair finds nothing to do
    other = wh.job_app().where("JOB_APP_ID = 'APP-B'").withColumn("JOB_APP_SRC_SYS_ID", F.lit(system + 1).cast("short"))
    wh.store.write(P.JOB_APP, wh.job_app().unionByName(other))
    for stop in ("job_app", "staging"):
        with pytest.raises(StopRequested):
            U.withdraw_batch(wh, RUN, DAYS[1], stop_at=stop)
    left = {("APP-A", system): 1, ("APP-C", system): 4, ("APP-B", system + 1): 3}
    assert pay(U.withdraw_batch(wh, RUN, DAYS[1])) == left  # APP-D's earlier row is unusable
    assert [r[0] for r in wh.staging().select("SourceExtractedDate").distinct().collect()] == [DAYS[0]]
    assert [r[0] for r in wh.control().select("SRC_FILE_DATE").collect()] == [DAYS[0]]
    assert [(r[0], r[1]) for r in wh.stats().select("SRC_FILE_DATE", "SRC_TBL_REC_CNT").collect()] == [(DAYS[0], 3)]


def test_erased_candidates_leave_both_tables_after_a_stop(wh):
    U.repair_job_app(wh, RUN)
    early = wh.job_app().withColumn("JOB_APP_UPDATE_DATE", F.lit(None).cast("date"))
    wh.store.write(P.JOB_APP, early)
    with pytest.raises(StopRequested):
        U.erase_expired_candidates(wh, DAYS[1], stop_at="job_app")
    assert {k for k, _ in pay(U.erase_expired_candidates(wh, DAYS[1]))} == {"APP-A", "APP-B", "APP-D"}
    assert wh.staging().where("CandidateID = 'c3'").count() == 0 and wh.staging().count() == 5


def test_a_stopped_ingest_loses_and_doubles_nothing(spark, tables):
    delivered = read_table(spark, tables, P.STAGING)
    wh = P.Warehouse(spark, tables, work_folder(spark))
    for stop in ("rows", "stats"):
        with pytest.raises(StopRequested):
            ingest(delivered, wh.store, P.STAGING, "2024-02", stop_at=stop)
    counts = {r[0]: r[1] for r in wh.stats().select("SRC_FILE_DATE", "SRC_TBL_REC_CNT").collect()}
    assert counts == {DAYS[0]: 3, DAYS[1]: 3}  # seen by loads although the ingest never ended
    assert ingest(delivered, wh.store, P.STAGING, "2024-02").count() == 6


def test_only_old_rows_are_compared_with_expired_candidates(spark):
    rows = spark.createDataFrame([(1, "A", DAYS[0]), (2, "A", DAYS[1]), (3, "B", DAYS[0]), (4, None, DAYS[0]), (5, "A", None)], "n int, _cand string, d date")
    left = U.without_expired(rows, "d", DAYS[1], spark.createDataFrame([("A",)], "_cand string"))
    assert {r.n for r in left.collect()} == {2, 3, 4}
