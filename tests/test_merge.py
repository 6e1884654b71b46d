"""Merge rules on small hand-made tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from keelson.operators import merge as M
from keelson.operators.conform import ColumnSpec

PAYLOAD = [ColumnSpec("CAND", "c", "bounded", 10), ColumnSpec("FLAG", "f", "yes_no", dtype="short"),
           ColumnSpec("D", "d", "date")]
KEYS = ["ID", "SYS", "SUB"]
SCHEMA = ("ID string, SYS short, SUB short, CAND string, FLAG short, D date, ETL_CREATE_DATETM timestamp_ntz, "
          "ETL_CREATE_EMP_LOGIN_NAME string, ETL_UPDATE_DATETM timestamp_ntz, ETL_UPDATE_EMP_LOGIN_NAME string")
OLD = dt.datetime(2020, 1, 1)


def run_time():
    return F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")


def target(spark):
    rows = [
        ("A-1", 1, 1, "cand-1", None, dt.date(2020, 1, 1), OLD, "old", OLD, "old"),
        ("A-2", 1, 1, "x", 1, None, OLD, "old", OLD, "old"),
        ("A-3", 1, 1, "y", 0, None, OLD, "old", OLD, "old"),
        ("A-1", 2, 1, "other system", 1, None, OLD, "old", OLD, "old"),
        (None, 1, 1, "null key", None, None, OLD, "old", OLD, "old"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def source(spark):
    rows = [
        ("a-1 ", 1, 1, "CAND-1", 0, dt.date(2020, 1, 1)),   # case and NULL->0 only: no change
        ("A-2", 1, 1, "x", None, None),                      # flag 1 -> NULL is a change
        ("A-9", 1, 1, "new", None, None),                    # new key
        (None, 1, 1, "null", None, None),                    # NULL key never matches
    ]
    return spark.createDataFrame(rows, "ID string, SYS short, SUB short, CAND string, FLAG short, D date")


def test_upsert_rules(spark):
    merged = M.merge_upsert(target(spark), source(spark), KEYS, PAYLOAD, run_time(), F.lit("me")).collect()
    by = {(r.ID, r.SYS, r.CAND): r for r in merged}
    assert len(merged) == 5 + 2  # target rows plus the two inserts (new key, NULL key)
    assert by[("A-1", 1, "cand-1")].MergeAction is None
    assert by[("A-1", 1, "cand-1")].ETL_UPDATE_EMP_LOGIN_NAME == "old"
    updated = by[("A-2", 1, "x")]
    assert updated.MergeAction == "UPDATE" and updated.FLAG is None and updated.ETL_CREATE_EMP_LOGIN_NAME == "me"
    assert by[("A-9", 1, "new")].MergeAction == "INSERT"
    assert by[(None, 1, "null")].MergeAction == "INSERT"
    assert by[("A-1", 2, "other system")].MergeAction is None


def test_update_can_keep_the_create_values(spark):
    merged = M.merge_upsert(target(spark), source(spark), KEYS, PAYLOAD, run_time(), F.lit("me"), keep_created=True).collect()
    by = {(r.ID, r.CAND): r for r in merged}
    assert by["A-2", "x"].ETL_CREATE_EMP_LOGIN_NAME == "old" and by["A-2", "x"].ETL_UPDATE_EMP_LOGIN_NAME == "me"
    assert by["A-9", "new"].ETL_CREATE_EMP_LOGIN_NAME == "me"


def test_strict_detection_counts_case_and_nulls(spark):
    loose = {r.ID: r.CHANGED for r in M.detect_changes(target(spark), source(spark), KEYS, PAYLOAD).collect()}
    strict = {r.ID: r.CHANGED for r in M.detect_changes(target(spark), source(spark), KEYS, PAYLOAD,
                                                         strict=True, fold_case=False).collect()}
    assert loose == {"A-1": False, "A-2": True}
    assert strict == {"A-1": True, "A-2": True}


def test_upsert_is_idempotent(spark):
    once = M.table_rows(M.merge_upsert(target(spark), source(spark), KEYS, PAYLOAD, run_time(), F.lit("me")))
    twice = M.merge_upsert(once, source(spark), KEYS, PAYLOAD, run_time(), F.lit("me"))
    assert twice.where(F.col(M.ACTION) == "UPDATE").count() == 0
    assert twice.where(F.col(M.ACTION) == "INSERT").count() == 1  # only the NULL key is inserted again


def test_latest_per_key_and_conflicts(spark):
    t1, t2 = dt.datetime(2024, 1, 1, 6), dt.datetime(2024, 1, 5, 6)
    rows = [("k", t1, "old"), ("k", t2, "new"), ("k", t2, "new"), ("j", t2, "a"), ("j", t2, "b"), (None, t1, "n")]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v string")
    got = {r["_key"]: (r.v, r._conflict, r._rows)
           for r in M.latest_per_key(df, F.col("k"), "t", ["k", "t", "v"]).collect()}
    assert got["k"] == ("new", False, 3)
    assert got["j"][1] is True
    assert got[None] == ("n", False, 1)


def test_control_accumulates(spark):
    ctl = spark.createDataFrame(
        [("JOB_APP", "Src", dt.date(2024, 1, 31), OLD, OLD, 10, 1, None, None)],
        "TARGET_TBL_NAME string, SRC_TBL_NAME string, SRC_FILE_DATE date, TARGET_TBL_LOAD_DATETM timestamp_ntz, "
        "SRC_TBL_LOAD_DATETM timestamp_ntz, SRC_TBL_REC_CNT long, REPROCESS_FLAG short, ETL_UPDATE_DATETM timestamp_ntz, "
        "ETL_UPDATE_EMP_LOGIN_NAME string")
    info = spark.createDataFrame(
        [("job_app ", "SRC", dt.date(2024, 1, 31), 5, OLD), ("JOB_APP", "Src", dt.date(2024, 2, 29), 7, OLD)],
        "TARGET_TBL_NAME string, SRC_TBL_NAME string, SRC_FILE_DATE date, SRC_TBL_REC_CNT long, "
        "SRC_TBL_LOAD_DATETM timestamp_ntz")
    out = {r.SRC_FILE_DATE: r for r in M.merge_accumulate(ctl, info, run_time(), F.lit("me")).collect()}
    assert out[dt.date(2024, 1, 31)].SRC_TBL_REC_CNT == 15 and out[dt.date(2024, 1, 31)].REPROCESS_FLAG == 0
    assert out[dt.date(2024, 1, 31)].TARGET_TBL_NAME == "JOB_APP"
    assert out[dt.date(2024, 2, 29)].SRC_TBL_REC_CNT == 7


def test_guarded_prepare_fails_on_conflict(spark, sf0001):
    from keelson.plans import job_applications as JA
    from keelson.plans.pipeline import prepare_batch

    staging = spark.read.parquet(f"{sf0001}/job_app_extract.parquet").limit(1)
    dup = staging.unionByName(staging.withColumn("OfferBase", F.lit("1.00")))
    members = spark.read.parquet(f"{sf0001}/lookup_member.parquet")
    with pytest.raises(PySparkException, match="latest load time"):
        prepare_batch(dup, members, (1, 1)).select(*JA.KEY_COLUMNS).collect()
