"""The job-application load as a sequence of Spark jobs.

One run applies one or more extract dates, oldest first::

    pending dates -> latest row per date and key -> lookup loads -> type, resolve
    -> merge into JOB_APP (new version) -> control rows -> log

All dates go through one merge that leaves what merging them one by one would
leave.  The first date that breaks a rule fails: its lookups are loaded, but neither
it nor any later date reaches JOB_APP.  Lookups are published before JOB_APP, and
JOB_APP before its control rows, so a stop at any point is repaired by running the
load again: the merge is idempotent and the control count is added only once, by the
run that finally writes it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from keelson.functions.cleanse import bounded, fold
from keelson.operators import lookups as LK
from keelson.operators import merge as M
from keelson.operators.conform import conform, with_violation
from keelson.plans import job_applications as JA
from keelson.plans.incremental import (
    Batch, EventBuffer, LoadFailed, RunContext, StopRequested, TaskLog, batch_stats,
    pending_map, stats_for,
)
from keelson.sources.staging import record_stats
from keelson.sources.tables import TableStore, cut_lineage, read_table, work_folder

CONTROL = "etl_control"
LOG = "etl_execution_log"
JOB_APP = "job_app"
EPOCH = dt.date(1970, 1, 1).toordinal()
STAGING = "job_app_extract"
QUARANTINE = "job_app_quarantine"
QUARANTINE_SCHEMA = StructType([*JA.STAGING_SCHEMA.fields, StructField("REASON", StringType())])


def lookup_table_name(table: str) -> str:
    return f"lookup/{table}"


class Warehouse:
    """The load's tables: delivered inputs plus versions written by loads."""

    def __init__(self, spark: SparkSession, tables_dir: str, root: str,
                 job_app: Callable[[], DataFrame] | None = None,
                 control: Callable[[], DataFrame] | None = None):
        self.spark = spark
        self.tables_dir = tables_dir

        def delivered(name: str) -> Callable[[], DataFrame]:
            return lambda: read_table(spark, tables_dir, name)

        def lookup(table: str) -> Callable[[], DataFrame]:
            return lambda: (
                read_table(spark, tables_dir, "lookup_member")
                .where(F.upper(F.rtrim(F.col(LK.LOOKUP))) == table)
                .select(*LK.MEMBER_COLUMNS)
            )

        initial = {
            JOB_APP: job_app or delivered(JOB_APP),
            CONTROL: control or delivered(CONTROL),
            LOG: delivered(LOG),
        }
        for spec in JA.LOOKUPS:
            initial[lookup_table_name(spec.table)] = lookup(spec.table)
        initial[QUARANTINE] = lambda: spark.createDataFrame([], QUARANTINE_SCHEMA)
        self.store = TableStore(spark, root, initial)
        self.known_from: DataFrame | None = None

    def staging(self) -> DataFrame:
        """The ingested staging table if there is one, else the extract as delivered."""
        if self.store.current_path(STAGING):
            return self.store.read_appends(STAGING, JA.STAGING_SCHEMA)
        return read_table(self.spark, self.tables_dir, STAGING)

    def registry(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return tuple(read_table(self.spark, self.tables_dir, n)
                     for n in ("src_sys_sub_src_sys", "src_sys", "sub_src_sys"))

    def lookup(self, table: str) -> DataFrame:
        return self.store.read(lookup_table_name(table))

    def lookups(self) -> DataFrame:
        frames = [self.lookup(s.table).select(*LK.MEMBER_COLUMNS) for s in JA.LOOKUPS]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def dated_lookups(self) -> DataFrame:
        """Members with the batch date from which each is known; NULL for those that were there before.

        They are stored, so that Spark plans with their measured size. Its estimate for a join
        multiplies the sides, and would shuffle all applications by a name that most of them share.
        """
        members = self.lookups()
        if self.known_from is None:
            return members.withColumn(LK.KNOWN_FROM, F.lit(None).cast("date"))
        keyed = members.withColumns({"_l": fold(F.col(LK.LOOKUP)), "_n": fold(F.col(LK.TYP_NAME))})
        path = work_folder(self.spark, "members")
        keyed.join(self.known_from, ["_l", "_n"], "left").drop("_l", "_n").write.parquet(path)
        return self.spark.read.parquet(path)

    def job_app(self) -> DataFrame:
        return self.store.read(JOB_APP)

    def control(self) -> DataFrame:
        return self.store.read(CONTROL)

    def log(self) -> DataFrame:
        return self.store.read_appended(LOG)

    def stats(self) -> DataFrame:
        """Rows and latest load time per extract date, as recorded for the ingested parts or else from staging."""
        if self.store.current_path(STAGING):
            return record_stats(self.store, STAGING)
        return batch_stats(self.staging(), JA.BATCH_COL, JA.LOADED_COL)


# ---------------------------------------------------------------- preparation
STRICT_PROBLEM = "Value breaks a strict rule: "


def app_key(c: str = JA.RAW_KEY):
    """Batch key: cleaned application ID cut to its stored length, upper-cased."""
    return F.upper(bounded(c, JA.ID_LENGTHS["JOB_APP_ID"]))


def system_ids(wh: Warehouse, name: str = JA.SOURCE_SYSTEM, sub_name: str = JA.SOURCE_SUBSYSTEM) -> tuple:
    """The two registry IDs (one row reaches the driver)."""
    row = LK.resolve_source_system(*wh.registry(), name, sub_name).collect()[0]
    return row["JOB_APP_SRC_SYS_ID"], row["JOB_APP_SUB_SRC_SYS_ID"]


def merge_key():
    """Batch key as the merge compares it: ``app_key`` without trailing spaces."""
    return fold(app_key())


def latest_rows(staging: DataFrame, dates: Sequence[dt.date] | None = None, key: Column | None = None) -> DataFrame:
    """One raw row per extract date and key, with what speaks against it in ``_problem``.

    Per date and key the row with the latest ``LoadedAt`` wins and exact repeats
    count once.  A problem is a strict violation in any of the key's rows, or
    different rows at the latest load time.  Rows with a NULL key form one group per
    date, which only a strict violation makes a problem.  ``key`` is ``merge_key`` by default.
    """
    if dates is not None:
        staging = staging.where(F.col(JA.BATCH_COL).isin(*dates))
    latest = M.latest_per_key(with_violation(staging, JA.STRICT_SPECS), merge_key() if key is None else key, JA.LOADED_COL, JA.STAGING_COLUMNS,
                              {"_bad": F.col("_bad")}, by=[JA.BATCH_COL])
    conflict = F.concat(F.lit("Key '"), F.col("_key"), F.lit("' has different rows at its latest load time"))
    problem = F.coalesce(F.concat(F.lit(STRICT_PROBLEM), F.col("_bad")),
                         F.when(F.col("_conflict"), conflict))
    return latest.select("_key", *JA.STAGING_COLUMNS, problem.alias("_problem"))


def typed_rows(latest: DataFrame, members: DataFrame, ids: tuple, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` and the 39 typed columns of rows whose key is not NULL."""
    enriched = LK.lookup_enrich(latest.where(F.col("_key").isNotNull()), JA.LOOKUPS, members, JA.BATCH_COL)
    return conform(enriched, JA.COLUMN_SPECS, {"src_sys_id": ids[0], "sub_src_sys_id": ids[1]}, keep=keep)


def prepare_batch(batch: DataFrame, members: DataFrame, ids: tuple) -> DataFrame:
    """One typed row per key of a batch, ready to merge; the query fails if any row has a problem."""
    latest = latest_rows(batch)
    ok = F.when(F.col("_problem").isNotNull(), F.raise_error(F.col("_problem"))).otherwise(F.lit(True))
    return typed_rows(latest.where(ok), members, ids).select(*JA.TYPED_COLUMNS)


def batch_names(batch: DataFrame) -> DataFrame:
    """Distinct names of all seven lookups in one pass over the batch."""
    return LK.distinct_members(batch, JA.LOOKUPS)


def members_after_lookup_loads(members: DataFrame, names: DataFrame, tables: list[str], run: RunContext) -> DataFrame:
    """Members as the lookup loads of ``tables`` would leave them, without writing."""
    new = LK.new_members(names.where(F.col(LK.LOOKUP).isin(*tables)) if tables else names.limit(0), members)
    numbered = LK.assign_ids(new, members)
    return cut_lineage(LK.merge_insert_only(members, numbered, run.time_col, run.login_col))


# ------------------------------------------------------------------- logging
class RunLog:
    """Events of one task for the dates that a run applies together."""

    def __init__(self, events: EventBuffer, task: str, dates: Sequence[dt.date]):
        self.logs = {d: TaskLog(events, task, d) for d in dates}

    @contextmanager
    def step(self, statement: str, message: str, dates: Sequence[dt.date] | None = None) -> Iterator[dict]:
        """START for each date, the block, then END with the counts that the block set per date.

        Any error is logged for the first date as ERROR, with its full text, and FAILED.
        """
        logs = [self.logs[d] for d in (self.logs if dates is None else dates)]
        counts: dict[dt.date, tuple] = {}
        for log in logs:
            log.event("START", statement, message)
        try:
            yield counts
        except StopRequested:
            raise
        except Exception as error:
            self.fail(logs[0].file_date if logs else None, statement, error)
        for log in logs:
            log.event("END", statement, message, *counts.get(log.file_date, ()))

    def fail(self, date: dt.date | None, statement: str, error: Exception | str) -> None:
        """Log ERROR and FAILED, unless this task has done so for the same error, and stop the load."""
        log = self.logs[date if date is not None else next(iter(self.logs))] if self.logs else None
        if log is None or isinstance(error, LoadFailed) and error.task == log.task:
            raise error
        log.error(statement, error)
        log.event("FAILED", "LOAD", f"Load failed: {error}")
        raise LoadFailed(f"{log.task} for {log.file_date}: {error}", log.task) from (error if isinstance(error, Exception) else None)


# ------------------------------------------------------------------- lookups
def merge_control(wh: Warehouse, rows: Sequence[tuple[str, Batch]], run: RunContext) -> None:
    """Publish the control table with a row per target and batch merged in."""
    if not rows:
        return
    found = wh.spark.createDataFrame(
        [(target, run.source_table, b.file_date, b.rows, b.loaded_at) for target, b in rows],
        "TARGET_TBL_NAME string, SRC_TBL_NAME string, SRC_FILE_DATE date, SRC_TBL_REC_CNT long, "
        "SRC_TBL_LOAD_DATETM timestamp_ntz",
    )
    merged = M.merge_accumulate(wh.control(), found, run.time_col, run.login_col)
    wh.store.write(CONTROL, merged.coalesce(1))  # one row per target and date


def load_lookups(wh: Warehouse, run: RunContext, due: dict[str, list[Batch]], events: EventBuffer,
                 main: RunLog | None = None) -> dict[str, int]:
    """Add unseen names to each lookup from the dates due for it; returns names added per lookup.

    One pass over the dates finds the names that are new, each with the first date
    that brings it.  Each lookup is published on its own, in the order of ``due``, and
    gets its control rows once all are done.  A failure stops the remaining lookups;
    finished ones stay, with their control rows.
    """
    added, finished = {}, []
    batches = {b.file_date: b for found in due.values() for b in found}
    if batches:
        staging = wh.staging().where(F.col(JA.BATCH_COL).isin(*batches))
        wanted = F.lit(False)
        for table, found in due.items():
            wanted = wanted | ((F.col(LK.LOOKUP) == table) & F.col(JA.BATCH_COL).isin(*[b.file_date for b in found]))
        names = LK.stack_names(staging, JA.LOOKUPS, keep=[JA.BATCH_COL]).where(wanted)
        first = names.groupBy(LK.LOOKUP, LK.NAME_KEY).agg(F.min(F.struct(JA.BATCH_COL, "NAME")).alias("_f"))
        first = first.select(LK.LOOKUP, LK.NAME_KEY, F.col("_f.NAME").alias(LK.TYP_NAME),
                             F.col(f"_f.{JA.BATCH_COL}").alias(LK.KNOWN_FROM))
    numbered, counts = None, {}
    try:
        for table, found in due.items():
            log = RunLog(events, JA.LOOKUP_BY_TABLE[table].task_name, [b.file_date for b in found])
            outer = main.step(f"RUN {JA.LOOKUP_BY_TABLE[table].task_name}", f"Lookup load {table}") if main else _quiet()
            with outer as outer_counts, log.step("LOAD", "Lookup load") as own:
                if found and numbered is None:
                    members = wh.lookups()
                    new = LK.new_members(first, members).join(first.drop(LK.TYP_NAME), [LK.LOOKUP, LK.NAME_KEY])
                    numbered = cut_lineage(LK.assign_ids(new, members, [LK.KNOWN_FROM]))
                    for r in numbered.groupBy(LK.LOOKUP, LK.KNOWN_FROM).count().collect():
                        counts[r[0], r[1]] = int(r[2])
                per_date = {b.file_date: counts.get((table, b.file_date), 0) for b in found}
                added[table] = sum(per_date.values())
                if added[table]:
                    mine = numbered.where(F.col(LK.LOOKUP) == table)
                    wh.store.write(lookup_table_name(table), LK.merge_insert_only(
                        wh.lookup(table), mine, run.time_col, run.login_col, table))
                for counted in (own, outer_counts):
                    counted.update({d: (n, n, 0) for d, n in per_date.items()})
            finished += [(table, b) for b in found]
    finally:
        merge_control(wh, finished, run)
    wh.known_from = None if numbered is None else numbered.select(
        F.col(LK.LOOKUP).alias("_l"), F.col(LK.NAME_KEY).alias("_n"), LK.KNOWN_FROM)
    return added


@contextmanager
def _quiet() -> Iterator[dict]:
    yield {}


def due_lookups(wh: Warehouse, run: RunContext, batches: Sequence[Batch], only_pending: bool = True) -> dict[str, list[Batch]]:
    """Per lookup, in load order, the batches that are to be loaded into it."""
    tables = [s.table for s in JA.LOOKUPS]
    if not only_pending:
        return {t: list(batches) for t in tables}
    pending = pending_map(wh.stats(), wh.control(), tables, run.source_table)
    dates = {t: {b.file_date for b in pending[t]} for t in tables}
    return {t: [b for b in batches if b.file_date in dates[t]] for t in tables}


def load_next_lookup(wh: Warehouse, spec: JA.LookupSpec, run: RunContext) -> int | None:
    """A lookup load on its own: the oldest date pending for this lookup. Returns the names added."""
    pending = pending_map(wh.stats(), wh.control(), [spec.table], run.source_table)[spec.table]
    if not pending:
        return None
    return logged(wh, lambda events: load_lookups(wh, run, {spec.table: pending[:1]}, events))[spec.table]


def logged(wh: Warehouse, load: Callable[[EventBuffer], object]):
    """Run a load and append its events to the execution log, whatever happens."""
    events = EventBuffer()
    try:
        return load(events)
    finally:
        if events.rows:
            wh.store.append(LOG, events.frame(wh.spark))


# ---------------------------------------------------------------- main load
@dataclass
class LoadResult:
    """What a load did with one extract date; ``error`` is set if the date failed."""

    file_date: dt.date | None
    inserted: int = 0
    updated: int = 0
    error: str | None = None


def load_batches(wh: Warehouse, run: RunContext, batches: Sequence[Batch], only_pending: bool = True,
                 keep_created: bool = False, quarantine: bool = False, onto: DataFrame | None = None,
                 stop_at: str | None = None) -> list[LoadResult]:
    """Apply extract dates to JOB_APP in the given order, up to the first that fails.

    ``only_pending``: lookups take only the dates pending for them.  ``keep_created``:
    updates leave the create time and login.  ``quarantine``: keys with a problem go to a
    table of their own instead of failing their date.  ``onto``: the rows to merge into,
    by default those of JOB_APP.  ``stop_at`` names a point at which to stop as if the
    process died ('lookups', 'merge', 'control').
    """
    if not batches:
        return []

    def maybe_stop(point: str) -> None:
        if stop_at == point:
            raise StopRequested(point)

    dates = [b.file_date for b in batches]
    results: dict[dt.date, LoadResult] = {}

    def load(events: EventBuffer) -> None:
        log = RunLog(events, JA.MAIN_TASK, dates)
        with log.step("EXEC pending_batch", "Batch check") as counts:
            counts.update({b.file_date: (b.rows,) for b in batches})
            latest = cut_lineage(latest_rows(wh.staging(), dates))
            problems = latest.where(F.col("_problem").isNotNull())
            found = [] if quarantine else problems.groupBy(JA.BATCH_COL).agg(F.min("_problem")).collect()
        problem = {r[0]: r[1] for r in found}
        failed = next((d for d in dates if d in problem), None)
        good = list(batches if failed is None else batches[: dates.index(failed)])
        good_dates = [b.file_date for b in good]
        log.logs = {d: log.logs[d] for d in [*good_dates, failed] if d is not None}
        events.rows = [r for r in events.rows if r[1] in log.logs]
        for own in log.logs.values():
            own.event("START", "LOAD", "Whole load")
        try:
            load_lookups(wh, run, due_lookups(wh, run, [b for b in batches if b.file_date in log.logs], only_pending), events, log)
            maybe_stop("lookups")
            if good:
                with log.step("SELECT ... INTO prepared", "Staging preparation", good_dates) as counts:
                    if quarantine:
                        set_aside(wh, problems, good_dates)
                        latest = latest.where(F.col("_problem").isNull())
                    rows = latest.where(F.col(JA.BATCH_COL).isin(*good_dates))
                    typed = cut_lineage(typed_rows(rows, wh.dated_lookups(), system_ids(wh), ["_key", JA.BATCH_COL]))
                    counts.update({r[0]: (r[1],) for r in typed.groupBy(JA.BATCH_COL).count().collect()})
                maybe_stop("merge")
                with log.step("MERGE", "Merge", good_dates) as counts:
                    target = wh.job_app() if onto is None else onto
                    results.update(merge_into_job_app(wh, run, target, typed, good_dates, keep_created))
                    counts.update({d: (r.inserted + r.updated, r.inserted, r.updated) for d, r in results.items()})
                maybe_stop("control")
                with log.step("MERGE CONTROL", "Control", good_dates) as counts:
                    merge_control(wh, [(JA.TARGET_TABLE, b) for b in good], run)
                    counts.update({d: (1,) for d in good_dates})
        except StopRequested:
            raise
        except Exception as error:
            log.fail(None, "LOAD", error)
        for d, r in results.items():
            log.logs[d].event("END", "LOAD", "Whole load", r.inserted + r.updated, r.inserted, r.updated)
        if failed is not None:
            results[failed] = LoadResult(failed, error=problem[failed])
            log.logs[failed].event("START", "SELECT ... INTO prepared", "Staging preparation")
            log.logs[failed].error("SELECT ... INTO prepared", problem[failed])
            log.logs[failed].event("FAILED", "LOAD", f"Load failed: {problem[failed]}")

    logged(wh, load)
    return list(results.values())


def merge_into_job_app(wh: Warehouse, run: RunContext, target: DataFrame, typed: DataFrame, dates: Sequence[dt.date],
                       keep_created: bool = False) -> dict[dt.date, LoadResult]:
    """Merge typed rows of all dates into JOB_APP at once; returns what each date inserted and updated."""
    source = cut_lineage(M.replayed(typed, "_key", JA.BATCH_COL, JA.KEY_COLUMNS, JA.PAYLOAD_SPECS))
    differs = M.payload_print(JA.PAYLOAD_SPECS, "t.") != F.col("s._first")
    merged = M.merge_upsert(target, source, JA.KEY_COLUMNS, JA.PAYLOAD_SPECS, run.time_col, run.login_col, keep_created,
                            change=F.col("s._again") | differs, differs=differs, known=F.col("t._tp").isNotNull())
    known, changed, day = F.col("_batch_known"), F.col("_batch_differs"), F.unix_date("_batch__first_date")
    seen, bins = Observation("merge"), F.lit(2 * len(dates))
    # a histogram with a bin for each value counts exactly, and its plan is as large for one date as for a thousand
    merged = merged.observe(seen, F.histogram_numeric(F.when(~known, 2 * day).when(changed, 2 * day + 1).cast("double"), bins).alias("events"))
    wh.store.write(JOB_APP, M.table_rows(merged))
    results = {d: LoadResult(d) for d in dates}
    for x, n in seen.get["events"] or ():
        day, updated = divmod(round(x), 2)
        result = results[dt.date.fromordinal(EPOCH + day)]
        if updated:
            result.updated += round(n)
        else:
            result.inserted += round(n)
    for day, n in source.select(F.explode("_dates")).groupBy("col").count().collect():
        results[day].updated += n
    return results


def set_aside(wh: Warehouse, problems: DataFrame, dates: Sequence[dt.date]) -> None:
    """Publish the quarantine table with all raw rows of the keys that have a problem on the given dates.

    Rows that an earlier run set aside for these dates are replaced, so none is there twice.
    """
    bad = problems.where(F.col("_key").isNotNull()).select(JA.BATCH_COL, "_key", F.col("_problem").alias("REASON"))
    rows = wh.staging().where(F.col(JA.BATCH_COL).isin(*dates)).withColumn("_key", merge_key())
    kept = wh.store.read(QUARANTINE).where(~F.col(JA.BATCH_COL).isin(*dates))
    wh.store.write(QUARANTINE, kept.unionByName(rows.join(bad, [JA.BATCH_COL, "_key"]).select(*QUARANTINE_SCHEMA.names)))


def load_job_applications(wh: Warehouse, run: RunContext, batch_date: dt.date | None = None,
                          stop_at: str | None = None) -> LoadResult:
    """Load one batch into JOB_APP; raises ``LoadFailed`` if it breaks a rule.

    Without ``batch_date`` the oldest date pending for JOB_APP is loaded (and
    nothing happens if there is none); with it, that date is reloaded, lookups
    included, whatever the control table says.
    """
    if batch_date is None:
        batches = pending_map(wh.stats(), wh.control(), [JA.TARGET_TABLE], run.source_table)[JA.TARGET_TABLE][:1]
    else:
        batches = [stats_for(wh.stats(), batch_date)]
    if not batches:
        return LoadResult(None)
    result = load_batches(wh, run, batches, only_pending=batch_date is None, stop_at=stop_at)[0]
    if result.error:
        raise LoadFailed(result.error, JA.MAIN_TASK)
    return result


def catch_up(wh: Warehouse, run: RunContext, **options) -> list[LoadResult]:
    """Load every pending JOB_APP batch, oldest first, until none is left or one fails.

    ``options`` are those of ``load_batches``.  The last result carries the error of a
    failure, which is in the log too; all that was published before it stays.
    """
    batches = pending_map(wh.stats(), wh.control(), [JA.TARGET_TABLE], run.source_table)[JA.TARGET_TABLE]
    try:
        return load_batches(wh, run, batches, **options)
    except LoadFailed as error:
        return [LoadResult(batches[0].file_date, error=str(error))]


def restart_after_stop(wh: Warehouse, run: RunContext, stop_at: str) -> LoadResult:
    """Stop a load at ``stop_at`` (or let it fail), then run it again."""
    try:
        load_job_applications(wh, run, stop_at=stop_at)
    except (StopRequested, LoadFailed):
        pass
    return load_job_applications(wh, run)


def rebuild_job_app(wh: Warehouse, run: RunContext) -> list[LoadResult]:
    """Publish JOB_APP, and its lookups, as replaying every batch from an empty table leaves them."""
    rows = wh.stats().orderBy("SRC_FILE_DATE").collect()
    batches = [Batch(r["SRC_FILE_DATE"], int(r["SRC_TBL_REC_CNT"]), r["SRC_TBL_LOAD_DATETM"]) for r in rows]
    return load_batches(wh, run, batches, only_pending=False, onto=wh.job_app().limit(0))
