"""Corrections of the application table outside the monthly load: repair, withdrawal of a batch, erasure.

Each publishes the application table first and staging and control after it, and finds its
work from what is still there. So a run that was stopped is completed by running it again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions.cleanse import bounded, fold
from keelson.operators import lookups as LK
from keelson.operators import merge as M
from keelson.operators.conform import conform, with_violation
from keelson.plans import job_applications as JA
from keelson.plans.incremental import RunContext, StopRequested
from keelson.plans.pipeline import CONTROL, JOB_APP, STAGING, RunLog, Warehouse, logged, system_ids
from keelson.plans.reports import expected_rows, loaded_rows
from keelson.sources.tables import cut_lineage

REPAIRS = "job_app_repairs"


def _typed(wh: Warehouse, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Raw rows typed as the load types them; values that break a strict rule become NULL."""
    src, sub = system_ids(wh)
    return conform(LK.lookup_enrich(rows, JA.LOOKUPS, wh.lookups()), JA.COLUMN_SPECS, {"src_sys_id": src, "sub_src_sys_id": sub},
                   keep=keep, enforce=False)


def _run(wh: Warehouse, task: str, date: dt.date | None, work: Callable[[dict], None]) -> None:
    """Do the work as one logged step; it sets the counts of its END event."""
    def run(events) -> None:
        with RunLog(events, task, [date]).step(task, task) as counts:
            work(counts)

    logged(wh, run)


def repair_job_app(wh: Warehouse, run: RunContext) -> DataFrame:
    """Bring every application to its newest loaded extract row, and add those that are missing.

    The keys concerned are listed with the action in the table ``job_app_repairs``; rows that
    break a strict rule are listed as 'UNUSABLE', with the value, and change nothing. The control table stays.
    """
    def repair(counts: dict) -> None:
        rows = with_violation(expected_rows(wh.staging(), wh.control()), JA.STRICT_SPECS)
        typed = cut_lineage(_typed(wh, rows, ["_bad"]))
        good = typed.where("_bad is null").drop("_bad")
        feed = M.feed_batch(wh.job_app(), good, JA.KEY_COLUMNS, JA.PAYLOAD_SPECS).withColumn("REASON", F.lit(None).cast("string"))
        unusable = typed.where("_bad is not null").select(F.lit("UNUSABLE").alias(M.ACTION), *JA.KEY_COLUMNS, F.col("_bad").alias("REASON"))
        found = wh.spark.read.parquet(wh.store.append(REPAIRS, feed.unionByName(unusable)))
        n = {r[0]: r[1] for r in found.groupBy(M.ACTION).count().collect()}
        if n.get(M.INSERT) or n.get(M.UPDATE):
            wh.store.write(JOB_APP, M.table_rows(M.merge_upsert(
                wh.job_app(), good, JA.KEY_COLUMNS, JA.PAYLOAD_SPECS, run.time_col, run.login_col)))
        inserted, updated = n.get(M.INSERT, 0), n.get(M.UPDATE, 0)
        counts[None] = inserted + updated, inserted, updated

    _run(wh, "REPAIR_JOB_APP", None, repair)
    return wh.job_app()


def _replacements(wh: Warehouse, date: dt.date) -> DataFrame:
    """Typed rows to go back to, for applications whose latest loaded date is ``date``; ``_gone`` where there is none."""
    rows = loaded_rows(wh.staging(), wh.control())
    concerned = rows.groupBy("_key").agg(F.max(JA.BATCH_COL).alias("_last")).where(F.col("_last") == date).select("_key")
    per_date = M.latest_per_key(rows.join(concerned, "_key", "left_semi"), F.col("_key"), JA.LOADED_COL, JA.STAGING_COLUMNS, by=[JA.BATCH_COL])
    usable = F.col("_bad").isNull() & ~F.col("_conflict") & (F.col(JA.BATCH_COL) < date)
    row = F.struct(*[F.col(c) for c in [JA.BATCH_COL, *[c for c in JA.STAGING_COLUMNS if c != JA.BATCH_COL]]])
    chosen = (with_violation(per_date, JA.STRICT_SPECS).groupBy("_key")
              .agg(F.max(F.when(usable, row)).alias("_row")))
    typed = _typed(wh, chosen.select("_key", F.col("_row").isNull().alias("_gone"), "_row.*"), ["_key", "_gone"])
    src, sub = system_ids(wh)
    return typed.withColumns({"JOB_APP_ID": F.col("_key"), JA.KEY_COLUMNS[1]: F.lit(src), JA.KEY_COLUMNS[2]: F.lit(sub)}).drop("_key")


def withdraw_batch(wh: Warehouse, run: RunContext, date: dt.date, stop_at: str | None = None) -> DataFrame:
    """Take an extract date back out of the application table, staging and control, so that it can be delivered anew.

    Applications last loaded on that date go back to their latest usable row before it, and
    are deleted if there is none. Lookup members stay. ``stop_at`` stops after the named
    table ('job_app', 'staging') as if the process died.
    """
    def withdraw(counts: dict) -> None:
        source = cut_lineage(_replacements(wh, date))
        source = source.withColumn("_print", M.payload_print(JA.PAYLOAD_SPECS))
        table = wh.job_app().withColumn("_print", M.payload_print(JA.PAYLOAD_SPECS))
        narrow = [*JA.KEY_COLUMNS, "_print"]

        def mark(rows: DataFrame, replacements: DataFrame) -> DataFrame:
            differs = F.col("s._sp").isNotNull() & (F.col("t._print") != F.col("s._print"))
            action = F.when(F.coalesce("s._gone", F.lit(False)), "DELETE").when(differs, M.UPDATE)
            return M.match_on_key(rows, replacements, JA.KEY_COLUMNS, "left").withColumn("_act", action)

        found = mark(table.select(*narrow), source.select(*narrow, "_gone"))
        n = {r[0]: r[1] for r in found.groupBy("_act").count().collect()}
        if n.get("DELETE") or n.get(M.UPDATE):
            marked = mark(table, source)
            update, audit = F.col("_act") == M.UPDATE, M.audit_values(run.time_col, run.login_col)
            new = {c: F.col(f"s.{c}") for c in JA.PAYLOAD_COLUMNS} | audit
            wh.store.write(JOB_APP, marked.where(F.col("_act").isNull() | update).select(*[
                F.when(update, new[c]).otherwise(F.col(f"t.{c}")).alias(c) if c in new else F.col(f"t.{c}") for c in JA.TARGET_COLUMNS]))
        if stop_at == "job_app":
            raise StopRequested(stop_at)
        wh.store.write(STAGING, wh.staging().where(F.col(JA.BATCH_COL) != date), [JA.BATCH_COL], label="all")
        if stop_at == "staging":
            raise StopRequested(stop_at)
        wh.store.write(CONTROL, wh.control().where(~F.col("SRC_FILE_DATE").eqNullSafe(F.lit(date))))
        deleted, updated = n.get("DELETE", 0), n.get(M.UPDATE, 0)
        counts[date] = deleted + updated, 0, updated

    _run(wh, "WITHDRAW_BATCH", date, withdraw)
    return wh.job_app()


def without_expired(rows: DataFrame, date: str, before: dt.date, expired: DataFrame) -> DataFrame:
    """Rows whose candidate ``_cand`` is not in ``expired``, where rows dated ``before`` or later need no look at it."""
    stays = F.col("_cand").isNull() | F.coalesce(F.col(date) >= before, F.lit(False))
    return rows.where(stays).unionByName(rows.where(~stays).join(expired, "_cand", "left_anti")).drop("_cand")


def erase_expired_candidates(wh: Warehouse, before: dt.date, stop_at: str | None = None) -> DataFrame:
    """Delete candidates without activity since ``before`` from the application table and from staging.

    Activity is the latest extract date of a candidate's staging rows or the latest update of
    an application, of any source system. A candidate without any date stays, and so do rows
    without a candidate. Rows that are recent themselves stay without a look at the list of expired
    candidates, so that only older ones are shuffled. The log holds counts only. ``stop_at='job_app'`` stops half-way as if the process died.
    """
    def erase(counts: dict) -> None:
        given = F.nullif(fold(bounded("CandidateID", JA.ID_LENGTHS["CAND_ID"])), F.lit(""))
        stored = F.nullif(fold(F.col("CAND_ID")), F.lit(""))
        staged, applications = wh.staging().withColumn("_cand", given), wh.job_app().withColumn("_cand", stored)
        active = staged.select("_cand", F.col(JA.BATCH_COL).alias("_d")).union(applications.select("_cand", "JOB_APP_UPDATE_DATE"))
        expired = cut_lineage(active.where("_cand is not null").groupBy("_cand").agg(F.max("_d").alias("_d")).where(F.col("_d") < before).select("_cand"))
        had = wh.job_app().count()
        wh.store.write(JOB_APP, without_expired(applications, "JOB_APP_UPDATE_DATE", before, expired))
        if stop_at == "job_app":
            raise StopRequested(stop_at)
        wh.store.write(STAGING, without_expired(staged, JA.BATCH_COL, before, expired).select(*JA.STAGING_COLUMNS), [JA.BATCH_COL], label="all")
        counts[None] = had - wh.job_app().count(), 0, 0

    _run(wh, "ERASE_EXPIRED_CANDIDATES", None, erase)
    return wh.job_app()
