"""Ready-to-run jobs over a folder of delivered tables.

Each job takes a Spark session and the folder holding ``<table>.parquet`` files
and returns a DataFrame.  Jobs that load data work in a fresh warehouse below
the session's ``spark.checkpoint.dir``: the delivered tables are the first
version of every table and are never modified; new versions, control rows and
log events are written to the warehouse and the job returns the resulting
table.

Jobs parameterised by an extract date use the date the application load would
take next (the oldest date pending for JOB_APP), so that each report answers
"what will the next load see".  Loads use ``RUN_TIME`` and ``LOGIN`` for their
audit values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import lookups as LK
from keelson.operators import merge as M
from keelson.plans import job_applications as JA
from keelson.plans import pipeline as P
from keelson.plans import reports as R
from keelson.plans import upkeep as U
from keelson.plans.incremental import RunContext, batch_stats, pending_map, stats_for
from keelson.plans.incremental import pending_batch as pending_batch_frame
from keelson.sources.tables import read_table, work_folder

RUN_TIME = dt.datetime(2025, 1, 1, 0, 0, 0)
LOGIN = "keelson_loader"
STALE_REFERENCE_DATE = dt.date(2025, 1, 1)
STALE_DAYS = 90
WITHDRAWN_DATE = dt.date(2024, 9, 30)
EXPIRY_DATE = dt.date(2024, 1, 1)


def run_context() -> RunContext:
    return RunContext(RUN_TIME, LOGIN, JA.SOURCE_TABLE)


def service_run() -> RunContext:
    """Context of the loads that run unattended every month."""
    return RunContext(dt.datetime(2025, 1, 31, 2, 0, 0), "svc_loader", JA.SOURCE_TABLE)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _staging(spark, tables_dir):
    return _t(spark, tables_dir, "job_app_extract")


def _members(spark, tables_dir):
    return _t(spark, tables_dir, "lookup_member")


def _warehouse(spark: SparkSession, tables_dir: str) -> P.Warehouse:
    return P.Warehouse(spark, tables_dir, work_folder(spark))


def next_batch_date(spark: SparkSession, tables_dir: str) -> dt.date | None:
    """The oldest extract date pending for JOB_APP (batch metadata only)."""
    stats = batch_stats(_staging(spark, tables_dir), JA.BATCH_COL, JA.LOADED_COL)
    rows = pending_batch_frame(stats, _t(spark, tables_dir, "etl_control"), JA.TARGET_TABLE, JA.SOURCE_TABLE).collect()
    return rows[0]["SRC_FILE_DATE"] if rows else None


def _ids(spark, tables_dir) -> tuple:
    reg = [_t(spark, tables_dir, n) for n in ("src_sys_sub_src_sys", "src_sys", "sub_src_sys")]
    row = LK.resolve_source_system(*reg, JA.SOURCE_SYSTEM, JA.SOURCE_SUBSYSTEM).collect()[0]
    return row[0], row[1]


# ------------------------------------------------------------ column rules
def conform_extract(spark, tables_dir):
    """Typed 39 columns of the next batch, every row kept, strict rules enforced."""
    d = next_batch_date(spark, tables_dir)
    return R.conform_extract(_staging(spark, tables_dir), _members(spark, tables_dir), _ids(spark, tables_dir), d)


def bounded_ids(spark, tables_dir):
    return R.cleansed(_staging(spark, tables_dir), JA.ID_SPECS)


def currency_codes(spark, tables_dir):
    return R.cleansed(_staging(spark, tables_dir), JA.CURRENCY_SPECS)


def parse_extract_dates(spark, tables_dir):
    return R.next_cleansed(_staging(spark, tables_dir), JA.DATE_SPECS, next_batch_date(spark, tables_dir))


def yes_no_flags(spark, tables_dir):
    return R.cleansed(_staging(spark, tables_dir), JA.FLAG_SPECS)


def strict_integers(spark, tables_dir):
    return R.next_cleansed(_staging(spark, tables_dir), JA.INT_SPECS, next_batch_date(spark, tables_dir))


def strict_decimals(spark, tables_dir):
    return R.next_cleansed(_staging(spark, tables_dir), JA.DECIMAL_SPECS, next_batch_date(spark, tables_dir))


def lenient_allowances(spark, tables_dir):
    return R.cleansed(_staging(spark, tables_dir), JA.MONEY_SPECS)


def employee_ids(spark, tables_dir):
    return R.cleansed(_staging(spark, tables_dir), JA.EMPLOYEE_SPECS)


def directory_employee_id(spark, tables_dir):
    return R.directory_employee_ids(_staging(spark, tables_dir), _t(spark, tables_dir, "employee_directory"))


def resolve_source_system(spark, tables_dir):
    reg = [_t(spark, tables_dir, n) for n in ("src_sys_sub_src_sys", "src_sys", "sub_src_sys")]
    return LK.resolve_source_system(*reg, JA.SOURCE_SYSTEM, JA.SOURCE_SUBSYSTEM)


def extract_validation_report(spark, tables_dir):
    return R.validation_report(_staging(spark, tables_dir))


# ---------------------------------------------------------------- staging
def batch_profile(spark, tables_dir):
    return R.batch_profile(_staging(spark, tables_dir))


def rejected_extract_rows(spark, tables_dir):
    return R.rejected_rows(_staging(spark, tables_dir), next_batch_date(spark, tables_dir))


def duplicate_source_keys(spark, tables_dir):
    return R.duplicate_source_keys(_staging(spark, tables_dir), next_batch_date(spark, tables_dir))


def key_collisions_after_cut(spark, tables_dir):
    return R.key_collisions(_staging(spark, tables_dir))


def application_status_history(spark, tables_dir):
    return R.application_status_history(_staging(spark, tables_dir))


def approx_distinct_candidates_per_batch(spark, tables_dir):
    return R.approx_distinct_candidates(_staging(spark, tables_dir))


def top_sub_sources_per_batch(spark, tables_dir):
    return R.top_sub_sources(_staging(spark, tables_dir))


def batch_to_batch_diff(spark, tables_dir):
    return R.batch_to_batch_diff(_staging(spark, tables_dir))


def status_transitions_by_month(spark, tables_dir):
    return R.status_transitions(_staging(spark, tables_dir))


def build_application_history(spark, tables_dir):
    """The history of all applications, written as a table of its own."""
    store = _warehouse(spark, tables_dir).store
    store.write("job_app_history", R.application_history(_staging(spark, tables_dir)))
    return store.read("job_app_history")


def audit_job_app_against_extract(spark, tables_dir):
    return R.agreement_with_extract(*[_t(spark, tables_dir, n) for n in ("job_app_extract", "job_app", "etl_control")],
                                    _members(spark, tables_dir), _ids(spark, tables_dir))


# ---------------------------------------------------------------- control
def pending_batch(spark, tables_dir):
    stats = batch_stats(_staging(spark, tables_dir), JA.BATCH_COL, JA.LOADED_COL)
    return pending_batch_frame(stats, _t(spark, tables_dir, "etl_control"), JA.TARGET_TABLE, JA.SOURCE_TABLE)


def pending_batches_by_target(spark, tables_dir):
    staging = _staging(spark, tables_dir)
    stats = batch_stats(staging, JA.BATCH_COL, JA.LOADED_COL)
    return R.pending_by_target(staging, stats, _t(spark, tables_dir, "etl_control"))


def control_status_by_target(spark, tables_dir):
    return R.control_status(_t(spark, tables_dir, "etl_control"))


def control_vs_staging_reconcile(spark, tables_dir):
    return R.control_vs_staging(_t(spark, tables_dir, "etl_control"), _staging(spark, tables_dir))


def late_redeliveries(spark, tables_dir):
    return R.late_redeliveries(_staging(spark, tables_dir), _t(spark, tables_dir, "etl_control"))


def merge_accumulate_control(spark, tables_dir):
    """The control table after recording a load of the next JOB_APP batch."""
    run = run_context()
    staging = _staging(spark, tables_dir)
    d = next_batch_date(spark, tables_dir)
    info = (
        staging.where(F.col(JA.BATCH_COL) == F.lit(d))
        .groupBy(JA.BATCH_COL).agg(F.count(F.lit(1)).alias("SRC_TBL_REC_CNT"), F.max(JA.LOADED_COL).alias("SRC_TBL_LOAD_DATETM"))
        .select(F.lit(JA.TARGET_TABLE).alias("TARGET_TBL_NAME"), F.lit(JA.SOURCE_TABLE).alias("SRC_TBL_NAME"),
                F.col(JA.BATCH_COL).alias("SRC_FILE_DATE"), "SRC_TBL_REC_CNT", "SRC_TBL_LOAD_DATETM")
    )
    return M.merge_accumulate(_t(spark, tables_dir, "etl_control"), info, run.time_col, run.login_col)


# -------------------------------------------------------------------- log
def load_run_durations(spark, tables_dir):
    return R.load_runs(_t(spark, tables_dir, "etl_execution_log"))


def failed_load_runs(spark, tables_dir):
    return R.failed_runs(_t(spark, tables_dir, "etl_execution_log"))


# ---------------------------------------------------------------- lookups
def lookup_enrich(spark, tables_dir):
    return R.enriched_ids(_staging(spark, tables_dir), _members(spark, tables_dir))


def distinct_members(spark, tables_dir):
    batch = _staging(spark, tables_dir).where(F.col(JA.BATCH_COL) == F.lit(next_batch_date(spark, tables_dir)))
    return LK.distinct_members(batch, JA.LOOKUPS).select(LK.LOOKUP, LK.NAME_KEY, F.col("ROW_COUNT").cast("long"),
                                                         F.col("SPELLINGS").cast("long"))


def new_lookup_members(spark, tables_dir):
    batch = _staging(spark, tables_dir).where(F.col(JA.BATCH_COL) == F.lit(next_batch_date(spark, tables_dir)))
    return LK.new_members(LK.distinct_members(batch, JA.LOOKUPS), _members(spark, tables_dir))


def assign_lookup_ids(spark, tables_dir):
    batch = _staging(spark, tables_dir).where(F.col(JA.BATCH_COL) == F.lit(next_batch_date(spark, tables_dir)))
    members = _members(spark, tables_dir)
    new = LK.new_members(LK.distinct_members(batch, JA.LOOKUPS), members)
    return LK.assign_ids(new, members).select(LK.LOOKUP, LK.NAME_KEY, LK.TYP_ID)


def lookup_duplicate_names(spark, tables_dir):
    return R.lookup_duplicates(_members(spark, tables_dir))


def unresolved_lookup_names(spark, tables_dir):
    return R.unresolved_names(_staging(spark, tables_dir), _members(spark, tables_dir))


def lookup_orphan_ids(spark, tables_dir):
    return R.orphan_ids(_t(spark, tables_dir, "job_app"), _members(spark, tables_dir))


# ------------------------------------------------------- batch against table
def _prepared(spark, tables_dir) -> DataFrame:
    """The next batch prepared as the load would prepare it, nothing written."""
    staging = _staging(spark, tables_dir)
    d = next_batch_date(spark, tables_dir)
    batch = staging.where(F.col(JA.BATCH_COL) == F.lit(d))
    members = _members(spark, tables_dir)
    stats = batch_stats(staging, JA.BATCH_COL, JA.LOADED_COL)
    tables = [s.table for s in JA.LOOKUPS]
    pend = pending_map(stats, _t(spark, tables_dir, "etl_control"), tables, JA.SOURCE_TABLE)
    due = [t for t in tables if any(b.file_date == d for b in pend[t])]
    members = P.members_after_lookup_loads(members, P.batch_names(batch), due, run_context())
    return P.prepare_batch(batch, members, _ids(spark, tables_dir))


def job_app_change_feed(spark, tables_dir):
    return M.feed_batch(_t(spark, tables_dir, "job_app"), _prepared(spark, tables_dir), JA.KEY_COLUMNS, JA.PAYLOAD_SPECS)


def merge_counts(spark, tables_dir):
    return M.merge_counts(job_app_change_feed(spark, tables_dir))


def detect_changes(spark, tables_dir):
    return M.detect_changes(_t(spark, tables_dir, "job_app"), _prepared(spark, tables_dir), JA.KEY_COLUMNS,
                            JA.PAYLOAD_SPECS)


def detect_changes_strict(spark, tables_dir):
    return M.detect_changes(_t(spark, tables_dir, "job_app"), _prepared(spark, tables_dir), JA.KEY_COLUMNS,
                            JA.PAYLOAD_SPECS, strict=True, fold_case=False)


def match_on_key(spark, tables_dir):
    return M.match_sides(_t(spark, tables_dir, "job_app"), _prepared(spark, tables_dir), JA.KEY_COLUMNS)


def upsert_batch_into_job_app(spark, tables_dir):
    run = run_context()
    merged = M.merge_upsert(_t(spark, tables_dir, "job_app"), _prepared(spark, tables_dir),
                            JA.KEY_COLUMNS, JA.PAYLOAD_SPECS, run.time_col, run.login_col)
    return M.table_rows(merged)


# ------------------------------------------------------------ application table
def offer_status_summary(spark, tables_dir):
    return R.offer_status_summary(_t(spark, tables_dir, "job_app"), _members(spark, tables_dir))


def requisition_funnel(spark, tables_dir):
    return R.requisition_funnel(_t(spark, tables_dir, "job_app"))


def source_channel_conversion(spark, tables_dir):
    return R.source_channel_conversion(_t(spark, tables_dir, "job_app"), _members(spark, tables_dir))


def candidate_multi_applications(spark, tables_dir):
    return R.candidate_multi_applications(_t(spark, tables_dir, "job_app"))


def base_pay_by_currency(spark, tables_dir):
    return R.base_pay_by_currency(_t(spark, tables_dir, "job_app"))


def stale_open_applications(spark, tables_dir):
    return R.stale_open_applications(_t(spark, tables_dir, "job_app"), _members(spark, tables_dir),
                                     STALE_REFERENCE_DATE, STALE_DAYS)


def time_to_offer_quantiles(spark, tables_dir):
    return R.time_to_offer_quantiles(_t(spark, tables_dir, "job_app"), _members(spark, tables_dir))


# ------------------------------------------------------------------- loads
def _lookup_rows(wh: P.Warehouse, tables: list[str]) -> DataFrame:
    frames = [LK.with_name_key(wh.lookup(t)) for t in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _load_one_lookup(table: str):
    def job(spark, tables_dir):
        wh = _warehouse(spark, tables_dir)
        P.load_next_lookup(wh, JA.LOOKUP_BY_TABLE[table], run_context())
        return _lookup_rows(wh, [table])

    job.__name__ = f"load_{table.lower()}"
    job.__doc__ = f"Add unseen names of the next pending batch to lookup {table}; return its members."
    return job


load_offer_status = _load_one_lookup("JOB_OFFR_STAT_TYP")
load_relocation_policy = _load_one_lookup("RELOC_POLICY_TYP")
load_disposition_reason = _load_one_lookup("DISPOSTN_REASN_TYP")
load_source_type = _load_one_lookup("JOB_APP_SRC_REF_TYP")
load_sub_source_type = _load_one_lookup("JOB_APP_SUB_SRC_REF_TYP")
load_referral_type = _load_one_lookup("JOB_APP_SRC_REFRL_TYP")
load_decline_reason = _load_one_lookup("JOB_OFFR_DECLN_REASN_TYP")


def load_all_lookups(spark, tables_dir):
    """The seven lookup loads for the next JOB_APP batch; all members after them."""
    wh = _warehouse(spark, tables_dir)
    run = run_context()
    d = next_batch_date(spark, tables_dir)
    if d is not None:
        due = P.due_lookups(wh, run, [stats_for(wh.stats(), d)])
        P.logged(wh, lambda events: P.load_lookups(wh, run, due, events))
    return _lookup_rows(wh, [s.table for s in JA.LOOKUPS])


def load_job_applications(spark, tables_dir):
    wh = _warehouse(spark, tables_dir)
    P.load_job_applications(wh, run_context())
    return wh.job_app()


def execution_log_events(spark, tables_dir):
    """Log rows the main load appends for its own task (none if nothing is pending)."""
    wh = _warehouse(spark, tables_dir)
    try:
        P.load_job_applications(wh, run_context())
    except P.LoadFailed:
        pass
    appended = wh.store.read_appends(P.LOG)
    if appended is None:
        return spark.createDataFrame([], _t(spark, tables_dir, "etl_execution_log").schema)
    return appended.where(F.col("TASK_NAME") == JA.MAIN_TASK)


def catch_up_pending_batches(spark, tables_dir):
    wh = _warehouse(spark, tables_dir)
    P.catch_up(wh, run_context())
    return wh.job_app()


def reload_named_batch(spark, tables_dir):
    """Reload the latest date already loaded into JOB_APP."""
    wh = _warehouse(spark, tables_dir)
    ctl = wh.control().where(F.upper(F.rtrim("TARGET_TBL_NAME")) == JA.TARGET_TABLE)
    d = ctl.agg(F.max("SRC_FILE_DATE")).collect()[0][0]
    if d is not None:
        P.load_job_applications(wh, run_context(), batch_date=d)
    return wh.job_app()


def restart_after_failure(spark, tables_dir):
    """Stop the load after publishing JOB_APP but before its control row, then rerun."""
    wh = _warehouse(spark, tables_dir)
    P.restart_after_stop(wh, run_context(), "control")
    return wh.job_app()


def full_rebuild_job_app(spark, tables_dir):
    """JOB_APP and its lookups rebuilt from all extracts; returns the new JOB_APP."""
    wh = _warehouse(spark, tables_dir)
    P.rebuild_job_app(wh, run_context())
    return wh.job_app()


def load_past_bad_rows(spark, tables_dir):
    """All pending batches loaded, except applications with bad rows, which go to a quarantine table."""
    wh = _warehouse(spark, tables_dir)
    P.catch_up(wh, service_run(), quarantine=True)
    return wh.job_app()


def catch_up_keeping_create_audit(spark, tables_dir):
    """All pending batches loaded; updated applications keep the time and login of their first load."""
    wh = _warehouse(spark, tables_dir)
    P.catch_up(wh, service_run(), keep_created=True)
    return wh.job_app()


# ----------------------------------------------------------------- upkeep
def repair_job_app(spark, tables_dir):
    """The application table with every application as its newest loaded extract row has it."""
    return U.repair_job_app(_warehouse(spark, tables_dir), service_run())


def withdraw_batch(spark, tables_dir):
    """The application table without what the extract of 2024-09-30 brought."""
    return U.withdraw_batch(_warehouse(spark, tables_dir), service_run(), WITHDRAWN_DATE)


def erase_expired_candidates(spark, tables_dir):
    """The application table without candidates whose last activity was before 2024."""
    return U.erase_expired_candidates(_warehouse(spark, tables_dir), EXPIRY_DATE)


def publish_readable_applications(spark, tables_dir):
    """Publish the application table with names in place of IDs, for analysts."""
    wh = _warehouse(spark, tables_dir)
    tables = [_t(spark, tables_dir, n) for n in ("lookup_member", "src_sys", "sub_src_sys", "employee_directory")]
    return spark.read.parquet(wh.store.write("job_app_readable", R.readable_applications(wh.job_app(), *tables)))


# ---------------------------------------------------------------- streams
def _stream(spark, tables_dir):
    """The delivered extract as a stream; like any table it is one file or a folder of files.

    Braces make the path a pattern, which a stream follows to either; a plain path must be a folder.
    """
    from keelson.streaming.extract_stream import extract_stream

    return extract_stream(spark, f"{tables_dir.rstrip('/')}/{{job_app_extract.parquet}}", files_per_trigger=None)


def stream_batch_profile(spark, tables_dir):
    """Per-date staging profile maintained while the extract is read as a stream."""
    from keelson.streaming.extract_stream import profile_stream

    return profile_stream(_stream(spark, tables_dir), work_folder(spark))


def stream_late_redelivery_alerts(spark, tables_dir):
    """Loaded dates receiving late rows, found while the extract streams in."""
    from keelson.streaming.extract_stream import late_rows_stream

    return late_rows_stream(_stream(spark, tables_dir), _t(spark, tables_dir, "etl_control"), work_folder(spark))


def stream_lookup_members(spark, tables_dir):
    """The seven lookups maintained from the extract read as a stream."""
    from keelson.streaming.extract_stream import lookup_stream

    wh = _warehouse(spark, tables_dir)
    return lookup_stream(_stream(spark, tables_dir), wh, run_context(), wh.store.root)


def stream_extract_to_job_app(spark, tables_dir):
    """JOB_APP kept current from the extract read as a stream."""
    from keelson.streaming.extract_stream import job_app_stream

    wh = _warehouse(spark, tables_dir)
    job_app_stream(_stream(spark, tables_dir), wh, service_run())
    return wh.job_app()


# ----------------------------------------------------------------- ingest
def ingest_staging_extract(spark, tables_dir):
    """Check the delivered extract against the staging schema and publish it by date."""
    from keelson.sources.staging import ingest

    wh = _warehouse(spark, tables_dir)
    return ingest(_staging(spark, tables_dir), wh.store, "job_app_extract")


def ingest_and_load_delivery(spark, tables_dir):
    """Ingest a delivery, load every pending date from the staging table and report what happened to each date."""
    from keelson.sources.staging import ingest

    wh = _warehouse(spark, tables_dir)
    ingest(_staging(spark, tables_dir), wh.store, P.STAGING)
    stats = wh.stats()
    pending = pending_map(stats, wh.control(), [JA.TARGET_TABLE], JA.SOURCE_TABLE)[JA.TARGET_TABLE]
    done = {r.file_date: r for r in P.catch_up(wh, run_context())}
    rows = []
    for b in pending:
        r = done.get(b.file_date)
        outcome = "not reached" if r is None else "failed" if r.error else "loaded"
        rows.append((b.file_date, outcome, *((r.inserted, r.updated) if outcome == "loaded" else (None, None))))
    outcomes = spark.createDataFrame(rows, "d date, OUTCOME string, RecordsInserted long, RecordsUpdated long")
    return stats.join(outcomes, stats["SRC_FILE_DATE"] == outcomes["d"], "left").select(
        F.col("SRC_FILE_DATE").alias(JA.BATCH_COL), F.col("SRC_TBL_REC_CNT").alias("STAGED_ROWS"),
        F.col("SRC_TBL_LOAD_DATETM").alias("LATEST_LOADED_AT"), F.coalesce("OUTCOME", F.lit("not pending")).alias("OUTCOME"),
        "RecordsInserted", "RecordsUpdated")


def replay_monthly_deliveries(spark, tables_dir):
    """Replay the extract month by month into an empty warehouse; each month's first ingest is stopped half-way."""
    from keelson.plans.replay import replay_deliveries

    def empty(name):
        return lambda: _t(spark, tables_dir, name).limit(0)

    wh = P.Warehouse(spark, tables_dir, work_folder(spark), job_app=empty(P.JOB_APP), control=empty(P.CONTROL))
    return replay_deliveries(wh, service_run(), _staging(spark, tables_dir), stop_at="rows")
