"""Loads over invented rows, with the expected results written out."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keelson import jobs
from keelson.plans import job_applications as JA
from keelson.plans import pipeline as P
from keelson.plans import reports as R
from keelson.plans.incremental import LoadFailed, RunContext
from keelson.plans.replay import replay_deliveries
from keelson.sources.tables import work_folder
from keelson.streaming.extract_stream import extract_stream, job_app_stream

from .made_up import DAYS, made_up_tables

RUN = RunContext(dt.datetime(2025, 1, 1), "tester", JA.SOURCE_TABLE)


def folder_with(spark, sf0001, make_rows=None):
    folder = work_folder(spark, "made-up-tables")
    made_up_tables(spark, sf0001, folder, make_rows)
    return folder


def warehouse(spark, folder):
    return P.Warehouse(spark, folder, work_folder(spark))


def content(df):
    return Counter(tuple(r) for r in df.collect())


def events(wh, task=JA.MAIN_TASK):
    return [r.EventName for r in wh.store.read_appends(P.LOG).where(F.col("TASK_NAME") == task).orderBy("EVENT_TIME").collect()]


def test_catching_up_at_once_equals_loading_date_by_date(spark, sf0001):
    one_by_one, at_once = warehouse(spark, sf0001), warehouse(spark, sf0001)
    single = []
    with pytest.raises(LoadFailed):
        while (r := P.load_job_applications(one_by_one, RUN)).file_date:
            single.append((r.file_date, r.inserted, r.updated))
    *done, failed = P.catch_up(at_once, RUN)
    assert [(r.file_date, r.inserted, r.updated) for r in done] == single and len(single) > 2
    assert failed.file_date == dt.date(2024, 11, 30) and failed.error
    assert content(at_once.job_app()) == content(one_by_one.job_app())
    assert content(at_once.lookups()) == content(one_by_one.lookups())
    assert content(at_once.control()) == content(one_by_one.control())
    assert P.catch_up(at_once, RUN)[0].error  # only the failing date is tried again


def test_blank_ids_are_set_aside_but_their_values_are_checked(spark, sf0001):
    def blank_twice(row):
        return [row("A", DAYS[0]), row(" ", DAYS[0], OfferBase="1"), row(None, DAYS[0], OfferBase="2")]

    wh = warehouse(spark, folder_with(spark, sf0001, blank_twice))
    assert P.load_job_applications(wh, RUN).inserted == 1
    wh = warehouse(spark, folder_with(spark, sf0001, lambda row: [row("A", DAYS[0]), row(" ", DAYS[0], OfferBase="x")]))
    with pytest.raises(LoadFailed, match="strict rule"):
        P.load_job_applications(wh, RUN)


def test_ids_that_differ_by_a_space_after_the_cut_are_one_key(spark, sf0001):
    long = "K" * 509

    def cut(row):
        return [row(f"{long} tail", DAYS[0]), row(long, DAYS[1], OfferBase="7.00")]

    wh = warehouse(spark, folder_with(spark, sf0001, cut))
    assert [(r.inserted, r.updated) for r in P.catch_up(wh, RUN)] == [(1, 0), (0, 1)]
    assert wh.job_app().count() == 1


@pytest.mark.parametrize("spec", JA.LOOKUPS, ids=lambda s: s.table)
def test_single_lookup_load(spark, sf0001, spec):
    def names(row):
        return [row("A", DAYS[0], **{spec.source: " Brand New "}), row("B", DAYS[0], **{spec.source: "brand new"}),
                row("C", DAYS[0], **{spec.source: "  "}), row("D", DAYS[1], **{spec.source: "Later"})]

    folder = folder_with(spark, sf0001, names)
    before = spark.read.parquet(f"{folder}/lookup_member.parquet").where(F.col("LOOKUP_TBL_NAME") == spec.table).collect()
    job = next(f for f in (jobs.load_offer_status, jobs.load_relocation_policy, jobs.load_disposition_reason,
                           jobs.load_source_type, jobs.load_sub_source_type, jobs.load_referral_type,
                           jobs.load_decline_reason) if f.__name__ == f"load_{spec.table.lower()}")
    after = job(spark, folder).collect()
    added = [r for r in after if r.ETL_CREATE_EMP_LOGIN_NAME == jobs.LOGIN]
    assert [(r.NAME_KEY, r.TYP_ID) for r in added] == [("BRAND NEW", max(r.TYP_ID for r in before) + 1)]
    assert len(after) == len(before) + 1


def test_named_batch_loads_all_its_lookups(spark, sf0001):
    folder = folder_with(spark, sf0001)
    wh = warehouse(spark, folder)
    P.catch_up(wh, RUN)
    again = P.load_job_applications(wh, RUN, batch_date=DAYS[1])
    control = wh.control().where(F.col("SRC_FILE_DATE") == DAYS[1]).collect()
    assert len(control) == 8 and {r.SRC_TBL_REC_CNT for r in control} == {2 * 4}
    assert again.inserted == 0 and again.updated == 3  # an older date overwrites newer values


def test_rebuilt_table_refers_to_known_members_only(spark, sf0001):
    wh = warehouse(spark, sf0001)
    P.rebuild_job_app(wh, RUN)
    assert wh.job_app().count() > 400
    assert R.orphan_ids(wh.job_app(), wh.lookups()).count() == 0


def test_bad_rows_go_to_quarantine_once(spark, sf0001):
    def with_bad_rows(row):
        return [row("A", DAYS[0]), row("B", DAYS[0]), row("B", DAYS[0], OfferBase="2.00"), row("A", DAYS[1], OfferBase="x"),
                row("C", DAYS[1]), row(None, DAYS[1], OfferBase="x")]

    wh = warehouse(spark, folder_with(spark, sf0001, with_bad_rows))
    assert not any(r.error for r in P.catch_up(wh, RUN, quarantine=True))
    assert {r.JOB_APP_ID for r in wh.job_app().collect()} == {"A", "C"}
    aside = wh.store.read(P.QUARANTINE)
    assert Counter(r.ApplicationID for r in aside.collect()) == {"A": 1, "B": 2}
    assert P.catch_up(wh, RUN, quarantine=True) == []
    P.load_batches(wh, RUN, [P.stats_for(wh.stats(), DAYS[0])], quarantine=True)
    assert wh.store.read(P.QUARANTINE).count() == 3


@pytest.mark.parametrize("broken", ["load_lookups", "merge_control", "merge_into_job_app"])
def test_every_failure_is_logged(spark, sf0001, monkeypatch, broken):
    def fail(*args, **kwargs):
        raise OSError("disk full")

    wh = warehouse(spark, folder_with(spark, sf0001))
    monkeypatch.setattr(P, broken, fail)
    with pytest.raises(LoadFailed, match="disk full"):
        P.load_job_applications(wh, RUN)
    assert events(wh)[-2:] == ["ERROR", "FAILED"]
    [result] = P.catch_up(wh, RUN)
    assert result.file_date == DAYS[0] and "disk full" in result.error


def test_failing_lookup_fails_the_main_load_too(spark, sf0001, monkeypatch):
    wh = warehouse(spark, folder_with(spark, sf0001, lambda row: [row("A", DAYS[0], RARSTATUS="Brand New")]))
    monkeypatch.setattr(P.LK, "merge_insert_only", lambda *a: 1 / 0)
    with pytest.raises(LoadFailed):
        P.load_job_applications(wh, RUN)
    assert events(wh)[-2:] == ["ERROR", "FAILED"]
    assert "FAILED" in events(wh, JA.LOOKUPS[0].task_name)


def test_all_steps_are_logged(spark, sf0001):
    wh = warehouse(spark, folder_with(spark, sf0001))
    P.load_job_applications(wh, RUN)
    assert Counter(events(wh)) == {"START": 12, "END": 12}  # check, 7 lookups, preparation, merge, control, whole load


def streamed(spark, folder, groups, restarts):
    """The warehouse after the rows of each group of load days came as one file, and what the stream reported last."""
    delivered, files = spark.read.parquet(f"{folder}/job_app_extract.parquet"), work_folder(spark, "files")
    wh = warehouse(spark, folder)
    for i, group in enumerate(groups):
        delivered.where(group).coalesce(1).write.mode("append").parquet(files)
        if restarts or i == len(groups) - 1:
            done = job_app_stream(extract_stream(spark, files), wh, RUN)
    return wh, done


@pytest.mark.parametrize("restarts", [True, False])
def test_stream_ends_like_one_catch_up_whatever_the_order(spark, sf0001, restarts):
    def rows(row):
        return [row("A", DAYS[0], OfferBase="1"), row("B", DAYS[0]), row("A", DAYS[1], OfferBase="2", RARSTATUS="Brand New"),
                row("D", DAYS[1]), row("A", DAYS[2], OfferBase="3"), row("E", DAYS[2], RARSTATUS="Brand New")]

    folder = folder_with(spark, sf0001, rows)
    groups = ["ApplicationID = 'B'", "ApplicationID IN ('D', 'E')", "ApplicationID = 'A'"]
    wh, done = streamed(spark, folder, groups, restarts)
    at_once = warehouse(spark, folder)
    P.catch_up(at_once, RUN)
    assert content(wh.job_app()) == content(at_once.job_app()) and wh.job_app().count() == 4
    assert content(wh.control()) == content(at_once.control())
    assert [(r.file_date, r.error) for r in done] == [(d, None) for d in DAYS]


def test_stream_takes_a_date_back_when_later_rows_make_it_fail(spark, sf0001):
    def rows(row):
        return [row("A", DAYS[0]), row("B", DAYS[1]), row("C", DAYS[2]), row("D", DAYS[1], OfferBase="bad")]

    folder = folder_with(spark, sf0001, rows)
    wh, done = streamed(spark, folder, [f"ApplicationID = '{k}'" for k in "ABCD"], restarts=True)
    assert {r.JOB_APP_ID for r in wh.job_app().collect()} == {"A"}
    assert [r.file_date for r in done] == DAYS[:2] and "strict rule" in done[-1].error
    assert events(wh)[-2:] == ["ERROR", "FAILED"]


def test_stopped_deliveries_replay_like_whole_ones(spark, sf0001):
    def rows(row):
        late = list(row("A", DAYS[0], OfferBase="9"))
        late[JA.STAGING_COLUMNS.index(JA.LOADED_COL)] = dt.datetime.combine(DAYS[1], dt.time(9))
        return [row("A", DAYS[0], OfferBase="1"), row("B", DAYS[0]), row("B", DAYS[0]), row("A", DAYS[1], OfferBase="2"),
                tuple(late), row("C", DAYS[2], OfferBase="bad")]

    folder = folder_with(spark, sf0001, rows)
    extract = spark.read.parquet(f"{folder}/job_app_extract.parquet")
    month = [d.replace(day=1) for d in DAYS]
    for stop in ("rows", None):
        wh = warehouse(spark, folder)
        found = sorted(tuple(r) for r in replay_deliveries(wh, RUN, extract, stop).collect())
        assert found == [(month[0], DAYS[0], 3, "loaded", 2, 0), (month[1], DAYS[0], 4, "loaded", 0, 1),
                         (month[1], DAYS[1], 1, "loaded", 0, 1), (month[2], DAYS[2], 1, "failed", None, None)]
        assert content(wh.staging().select(extract.columns)) == content(extract)


def test_history_has_one_row_per_version(spark, sf0001):
    folder = folder_with(spark, sf0001)
    found = jobs.build_application_history(spark, folder)
    got = sorted((r.APP_KEY, r.VALID_FROM, r.VALID_TO or dt.date.max) for r in found.collect())
    assert got == [("APP-A", DAYS[0], DAYS[2]), ("APP-A", DAYS[2], dt.date.max), ("APP-B", DAYS[0], DAYS[1]),
                   ("APP-B", DAYS[1], DAYS[2]), ("APP-B", DAYS[2], dt.date.max), ("APP-C", DAYS[1], dt.date.max),
                   ("APP-D", DAYS[0], DAYS[2]), ("APP-D", DAYS[2], dt.date.max), ("APP-E", DAYS[0], dt.date.max)]


def test_application_table_agrees_with_what_was_just_loaded(spark, sf0001):
    folder = folder_with(spark, sf0001)
    wh = warehouse(spark, folder)
    P.catch_up(wh, RUN)
    found = R.agreement_with_extract(wh.staging(), wh.job_app(), wh.control(), wh.lookups(), P.system_ids(wh)).collect()
    assert len(found) == 37 and {(r.KEYS, r.DIFFERENT) for r in found} == {(5, 0)}
    fewer = wh.job_app().where("JOB_APP_ID <> 'APP-C'").withColumn("CAND_ID", F.lit("other"))
    found = {r.COLUMN_NAME: (r.KEYS, r.DIFFERENT) for r in R.agreement_with_extract(
        wh.staging(), fewer, wh.control(), wh.lookups(), P.system_ids(wh)).collect()}
    assert found["JOB_APP_ID"] == (5, 1) and found["CAND_ID"] == (4, 4) and found["JOB_CODE"] == (4, 0)


def test_delivery_is_ingested_and_loaded_from_the_staging_table(spark, sf0001):
    found = {r[0]: r for r in jobs.ingest_and_load_delivery(spark, sf0001).collect()}
    assert sum(r.STAGED_ROWS for r in found.values()) == spark.read.parquet(f"{sf0001}/job_app_extract.parquet").count()
    assert found[dt.date(2024, 11, 30)].OUTCOME == "failed" and found[dt.date(2024, 12, 31)].OUTCOME == "not reached"
    assert all((r.RecordsInserted is not None) == (r.OUTCOME == "loaded") for r in found.values())


def test_batch_differences(spark, sf0001):
    folder = folder_with(spark, sf0001)
    found = {(r[0], r[1]): r[2] for r in jobs.batch_to_batch_diff(spark, folder).collect()}
    assert found == {(DAYS[1], "new"): 1, (DAYS[1], "changed"): 1, (DAYS[1], "unchanged"): 2, (DAYS[1], "dropped"): 1,
                     (DAYS[2], "changed"): 3, (DAYS[2], "dropped"): 1}


def test_approximate_figures_stay_within_their_error(spark, sf001):
    exact = {r[0]: r[1] for r in spark.read.parquet(f"{sf001}/job_app_extract.parquet").groupBy("SourceExtractedDate").agg(
        F.count_distinct(F.upper(F.nullif(F.trim("CandidateID"), F.lit(""))))).collect()}
    for r in jobs.approx_distinct_candidates_per_batch(spark, sf001).collect():
        assert abs(r.CANDIDATES_EST - exact[r[0]]) <= 0.05 * exact[r[0]] + 1
    for r in jobs.time_to_offer_quantiles(spark, sf001).collect():
        assert r.P25 <= r.P50 <= r.P75 and r.OFFERS > 0


def test_names_without_an_id_are_found_in_the_directory(spark, sf0001):
    def people(row):
        return [row("A", DAYS[0], ReportsToManager=" ann  LEE ", ReferredBy="Bo (7)"), row("B", DAYS[0], ReportsToManager="Cy", ReferredBy="alee"),
                row("C", DAYS[0], ReportsToManager=None, ReferredBy="nobody")]

    staging = spark.read.parquet(f"{folder_with(spark, sf0001, people)}/job_app_extract.parquet")
    directory = spark.createDataFrame([(1, "Ann Lee", ["alee"]), (2, "Cy", None), (3, "CY ", []), (4, None, [None])],
                                      "EMP_ID long, DISPLAY_NAME string, ALIASES array<string>")
    found = {r.ApplicationID: (r.MGR_EMP_ID, r.REFRL_EMP_ID) for r in R.directory_employee_ids(staging, directory).collect()}
    assert found == {"A": ("1", "7"), "B": (None, "1"), "C": (None, None)}


def test_nothing_pending_gives_no_rows(spark, sf0001):
    folder = folder_with(spark, sf0001, lambda row: [])
    assert jobs.parse_extract_dates(spark, folder).count() == 0
    assert jobs.merge_accumulate_control(spark, folder).count() == 0
    assert P.load_job_applications(warehouse(spark, folder), RUN).file_date is None
