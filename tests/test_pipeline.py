"""The load end to end on the smallest tables: restart, failure and lookups."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keelson.plans import job_applications as JA
from keelson.plans import pipeline as P
from keelson.plans.incremental import LoadFailed, RunContext, StopRequested
from keelson.sources.tables import work_folder

RUN = RunContext(dt.datetime(2025, 1, 1), "tester", JA.SOURCE_TABLE)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def control_row(wh, target, day):
    return wh.control().where((F.col("TARGET_TBL_NAME") == target) & (F.col("SRC_FILE_DATE") == day)).collect()


def test_restart_after_stop_equals_one_load(spark, sf0001):
    straight = P.Warehouse(spark, sf0001, work_folder(spark))
    first = P.load_job_applications(straight, RUN)
    stopped = P.Warehouse(spark, sf0001, work_folder(spark))
    with pytest.raises(StopRequested):
        P.load_job_applications(stopped, RUN, stop_at="control")
    rerun = P.load_job_applications(stopped, RUN)
    assert rerun.file_date == first.file_date
    assert rows(stopped.job_app()) == rows(straight.job_app())
    assert rerun.inserted + rerun.updated == 0  # the stopped run already published JOB_APP
    a = control_row(straight, "JOB_APP", first.file_date)[0]
    b = control_row(stopped, "JOB_APP", first.file_date)[0]
    assert a.SRC_TBL_REC_CNT == b.SRC_TBL_REC_CNT  # counted once
    assert len(straight.job_app().collect()) == len(P.Warehouse(spark, sf0001, work_folder(spark)).job_app().collect()) \
        + first.inserted


def test_failing_batch_keeps_table_and_control(spark, sf0001):
    wh = P.Warehouse(spark, sf0001, work_folder(spark))
    bad_day = dt.date(2024, 11, 30)
    before_rows = rows(wh.job_app())
    before_ctl = control_row(wh, "JOB_APP", bad_day)
    with pytest.raises(LoadFailed):
        P.load_job_applications(wh, RUN, batch_date=bad_day)
    assert rows(wh.job_app()) == before_rows
    assert control_row(wh, "JOB_APP", bad_day) == before_ctl
    events = [r.EventName for r in wh.store.read_appends(P.LOG).where(F.col("TASK_NAME") == JA.MAIN_TASK)
              .orderBy("EVENT_TIME").collect()]
    assert events[-2:] == ["ERROR", "FAILED"]
    lookups_done = wh.store.read(P.CONTROL).where(
        (F.col("SRC_FILE_DATE") == bad_day) & (F.col("TARGET_TBL_NAME") != "JOB_APP")
        & (F.col("ETL_UPDATE_EMP_LOGIN_NAME") == "tester")).count()
    assert lookups_done > 0  # lookup loads committed before the merge failed


def test_lookup_ids_stable_and_above_previous_max(spark, sf0001):
    wh = P.Warehouse(spark, sf0001, work_folder(spark))
    before = {(r.LOOKUP_TBL_NAME, r.TYP_ID): r.TYP_NAME for r in wh.lookups().collect()}
    maxima = Counter()
    for (t, i) in before:
        maxima[t] = max(maxima[t], i)
    P.load_job_applications(wh, RUN)
    after = wh.lookups().collect()
    for r in after:
        key = (r.LOOKUP_TBL_NAME, r.TYP_ID)
        if key in before:
            assert before[key] == r.TYP_NAME
        else:
            assert r.TYP_ID > maxima[r.LOOKUP_TBL_NAME] and r.ETL_CREATE_EMP_LOGIN_NAME == "tester"
    folded = Counter((r.LOOKUP_TBL_NAME, r.TYP_NAME.upper().rstrip(" ") if r.TYP_NAME is not None else None)
                     for r in after)
    assert max(folded.values()) == 1
