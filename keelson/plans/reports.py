"""Read-only queries over staging, the application table, lookups, control and log.

Every function takes DataFrames (and parameters) and returns a DataFrame; none
writes.  Aggregations are keyed so that partial aggregation runs map-side and
the only rows that cross the network are per-group partials.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.cleanse import clean, employee_id, fold, row_fingerprint
from keelson.operators import lookups as LK
from keelson.operators import merge as M
from keelson.operators.conform import ColumnSpec, conform, strict_violations
from keelson.plans import job_applications as JA
from keelson.plans.incremental import pending_dates
from keelson.plans.pipeline import app_key, latest_rows, merge_key
from keelson.sources.tables import batch_scan

ROW_ID = [JA.BATCH_COL, JA.LOADED_COL, JA.RAW_KEY]


# ------------------------------------------------------------- column rules
def cleansed(staging: DataFrame, specs, batch_date: dt.date | None = None) -> DataFrame:
    """Raw row identity plus the typed columns of ``specs`` (strict rules enforced)."""
    df = staging if batch_date is None else batch_scan(staging, JA.BATCH_COL, batch_date)
    return conform(df, specs, keep=ROW_ID)


def next_cleansed(staging: DataFrame, specs, batch_date: dt.date | None) -> DataFrame:
    """``cleansed`` for the next batch; no rows if none is pending."""
    return cleansed(staging, specs, batch_date) if batch_date else cleansed(staging.limit(0), specs)


def directory_employee_ids(staging: DataFrame, directory: DataFrame) -> DataFrame:
    """Manager and referrer of every staging row as employee IDs, through the directory where the text has none.

    A name finds an employee if the directory lists it, as display name or alias, for that
    one only; case, padding and repeated spaces do not count.  Namesakes and unknown names
    give NULL.  Rows without a name get a key of their own, so that they spread over tasks.
    """
    def key(name: Column) -> Column:
        return fold(clean(F.regexp_replace(name, " +", " ")))

    names = F.explode(F.concat(F.array("DISPLAY_NAME"), F.coalesce("ALIASES", F.array().cast("array<string>"))))
    known = (directory.select("EMP_ID", names.alias("_name")).select("EMP_ID", key(F.col("_name")).alias("_name"))
             .where(F.col("_name").isNotNull()).groupBy("_name")
             .agg(F.min("EMP_ID").alias("_low"), F.max("EMP_ID").alias("_high")).where("_low = _high"))
    out = staging
    for spec in JA.EMPLOYEE_SPECS:
        given, found = employee_id(spec.source), known.select(F.col("_name").alias("_k"), F.col("_low").cast("string").alias("_id"))
        own = F.concat(F.lit("\n"), F.xxhash64(*ROW_ID).cast("string"))
        out = out.withColumn("_k", F.when(given.isNull(), key(F.col(spec.source)))).withColumn("_k", F.coalesce("_k", own))
        out = out.join(found, "_k", "left").withColumn(spec.target, F.coalesce(given, "_id")).drop("_k", "_id")
    return out.select(*ROW_ID, *[s.target for s in JA.EMPLOYEE_SPECS])


def validation_report(staging: DataFrame) -> DataFrame:
    """Every non-blank staging value that breaks its strict rule."""
    return strict_violations(staging, JA.STRICT_SPECS, ROW_ID)


def conform_extract(staging: DataFrame, members: DataFrame, ids: tuple, batch_date: dt.date) -> DataFrame:
    """The batch typed into the 39 columns, every row kept, strict rules enforced."""
    batch = batch_scan(staging, JA.BATCH_COL, batch_date)
    enriched = LK.lookup_enrich(batch, JA.LOOKUPS, members)
    return conform(enriched, JA.COLUMN_SPECS, {"src_sys_id": ids[0], "sub_src_sys_id": ids[1]})


# ------------------------------------------------------------ staging profile
def batch_profile(staging: DataFrame) -> DataFrame:
    """Per extract date: rows, distinct keys, NULL keys, exact repeats, load span.

    Distinct rows are found by a partial aggregation on a fingerprint of all
    39 columns and the exact load time, so the shuffle carries a hash per row; the
    per-date figures are then aggregated from those distinct rows.
    """
    distinct_rows = (
        staging.select(JA.BATCH_COL, row_fingerprint(JA.STAGING_COLUMNS).alias("_fp"), app_key().alias("_key"),
                       JA.LOADED_COL)
        .groupBy(JA.BATCH_COL, "_fp", JA.LOADED_COL)
        .agg(F.count(F.lit(1)).alias("_m"), F.first("_key").alias("_key"))
    )
    per_date = distinct_rows.groupBy(JA.BATCH_COL).agg(
        F.sum("_m").alias("ROW_COUNT"),
        F.count_distinct("_key").alias("KEY_COUNT"),
        F.sum(F.when(F.col("_key").isNull(), F.col("_m")).otherwise(0)).alias("NULL_KEY_ROWS"),
        (F.sum("_m") - F.count(F.lit(1))).alias("REPEAT_ROWS"),
        F.min(JA.LOADED_COL).alias("FIRST_LOADED"),
        F.max(JA.LOADED_COL).alias("LAST_LOADED"),
    )
    return per_date.select(
        JA.BATCH_COL,
        *[F.col(c).cast("long").alias(c) for c in ("ROW_COUNT", "KEY_COUNT", "NULL_KEY_ROWS", "REPEAT_ROWS")],
        "FIRST_LOADED", "LAST_LOADED",
    )


def rejected_rows(staging: DataFrame, batch_date: dt.date) -> DataFrame:
    """Rows of a batch the load sets aside: NULL keys, superseded rows, repeats."""
    batch = batch_scan(staging, JA.BATCH_COL, batch_date)
    distinct_rows = batch.groupBy(*JA.STAGING_COLUMNS).agg(F.count(F.lit(1)).alias("_m")).withColumn("_key", app_key())
    latest = distinct_rows.groupBy("_key").agg(F.max(JA.LOADED_COL).alias("_latest"))
    j = distinct_rows.join(latest, distinct_rows["_key"].eqNullSafe(latest["_key"]), "left").drop(latest["_key"])
    reason = (
        F.when(F.col("_key").isNull(), F.lit("null key"))
        .when(F.col(JA.LOADED_COL) < F.col("_latest"), F.lit("superseded"))
        .when(F.col("_m") > 1, F.lit("repeat"))
    )
    count = F.when(reason == "repeat", F.col("_m") - 1).otherwise(F.col("_m"))
    return j.select(JA.RAW_KEY, JA.LOADED_COL, reason.alias("REJECT_REASON"), count.cast("long").alias("ROW_COUNT")) \
        .where(F.col("REJECT_REASON").isNotNull())


def duplicate_source_keys(staging: DataFrame, batch_date: dt.date) -> DataFrame:
    """Keys with several different rows at their latest load time."""
    batch = batch_scan(staging, JA.BATCH_COL, batch_date).withColumn("_key", app_key()).where(F.col("_key").isNotNull())
    distinct_rows = batch.groupBy("_key", *JA.STAGING_COLUMNS).agg(F.count(F.lit(1)).alias("_m"))
    per_key = distinct_rows.groupBy("_key").agg(
        F.max(JA.LOADED_COL).alias("_latest"),
        F.sum("_m").alias("ROW_COUNT"),
    )
    at_latest = distinct_rows.join(per_key, "_key").where(F.col(JA.LOADED_COL) == F.col("_latest"))
    return (
        at_latest.groupBy("_key").agg(F.count(F.lit(1)).alias("DISTINCT_ROWS"), F.first("ROW_COUNT").alias("ROW_COUNT"))
        .where(F.col("DISTINCT_ROWS") > 1)
        .select(F.col("_key").alias("KEY_FOLDED"), F.col("DISTINCT_ROWS").cast("long"), F.col("ROW_COUNT").cast("long"))
    )


def key_collisions(staging: DataFrame) -> DataFrame:
    """Folded keys reached from several distinct raw application IDs."""
    per_raw = staging.groupBy(JA.RAW_KEY).agg(F.count(F.lit(1)).alias("_n")).withColumn("_key", app_key())
    return (
        per_raw.where(F.col("_key").isNotNull())
        .groupBy("_key")
        .agg(
            F.count(F.lit(1)).alias("RAW_VARIANTS"),
            F.max(F.char_length(JA.RAW_KEY)).alias("LONGEST"),
            F.sum("_n").alias("ROW_COUNT"),
        )
        .where(F.col("RAW_VARIANTS") > 1)
        .select(F.col("_key").alias("KEY_FOLDED"), F.col("RAW_VARIANTS").cast("long"),
                F.col("LONGEST").cast("int"), F.col("ROW_COUNT").cast("long"))
    )


def application_status_history(staging: DataFrame) -> DataFrame:
    """First and last extract date at which each application held each status."""
    keyed = staging.select(app_key().alias("_key"), JA.BATCH_COL, JA.LOADED_COL,
                           fold(clean("RARSTATUS")).alias("STATUS")).where(F.col("_key").isNotNull())
    latest = keyed.groupBy("_key", JA.BATCH_COL).agg(F.max(JA.LOADED_COL).alias("_latest"))
    at_latest = keyed.join(latest, ["_key", JA.BATCH_COL]).where(F.col(JA.LOADED_COL) == F.col("_latest"))
    return (
        at_latest.where(F.col("STATUS").isNotNull())
        .groupBy(F.col("_key").alias("APP_KEY"), "STATUS")
        .agg(F.min(JA.BATCH_COL).alias("FIRST_SEEN"), F.max(JA.BATCH_COL).alias("LAST_SEEN"),
             F.count_distinct(JA.BATCH_COL).cast("long").alias("EXTRACTS"))
    )


def status_transitions(staging: DataFrame) -> DataFrame:
    """Per extract date, how many applications moved from which offer status to which, or stayed.

    An application keeps its status until an extract shows another one.  So only its changes
    are counted; those who stay follow from sums over the dates of all changes before.
    """
    status = F.upper(F.nullif(F.btrim("RARSTATUS", F.lit(" \u00a0")), F.lit("")))
    seen = staging.select(app_key().alias("_key"), JA.BATCH_COL, JA.LOADED_COL, status.alias("_status")).where("_key is not null")
    # the latest load time wins; a status beats none there, and the first in order beats others
    latest = seen.groupBy("_key", JA.BATCH_COL, JA.LOADED_COL).agg(F.min("_status").alias("_status")).groupBy("_key", JA.BATCH_COL).agg(
        F.max_by("_status", JA.LOADED_COL).alias("_status")).where("_status is not null")
    before = F.lag("_status").over(Window.partitionBy("_key").orderBy(JA.BATCH_COL))
    moves = (latest.withColumn("_from", before).where(~F.col("_from").eqNullSafe(F.col("_status")))
             .groupBy(JA.BATCH_COL, "_from", "_status").agg(F.count(F.lit(1)).alias("_n")))
    changes = moves.select(JA.BATCH_COL, F.inline(F.array(
        F.struct(F.col("_status").alias("s"), F.col("_n").alias("come"), F.lit(0).cast("long").alias("go")),
        F.struct(F.col("_from").alias("s"), F.lit(0).cast("long").alias("come"), F.col("_n").alias("go"))))).where("s is not null")
    dates = staging.select(JA.BATCH_COL).distinct()
    grid = dates.join(changes.select("s").distinct())  # both are short lists
    held = grid.join(changes.groupBy(JA.BATCH_COL, "s").agg(F.sum("come").alias("come"), F.sum("go").alias("go")), [JA.BATCH_COL, "s"], "left")
    earlier = Window.partitionBy("s").orderBy(JA.BATCH_COL).rowsBetween(Window.unboundedPreceding, -1)
    stayed = F.coalesce(F.sum(F.coalesce("come", F.lit(0)) - F.coalesce("go", F.lit(0))).over(earlier), F.lit(0)) - F.coalesce("go", F.lit(0))
    stay = held.select(JA.BATCH_COL, F.col("s").alias("FROM_STATUS"), F.col("s").alias("TO_STATUS"), stayed.alias("APPLICATIONS"))
    return moves.toDF(JA.BATCH_COL, "FROM_STATUS", "TO_STATUS", "APPLICATIONS").unionByName(stay.where("APPLICATIONS > 0"))


def approx_distinct_candidates(staging: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct candidates per date."""
    cand = F.upper(clean("CandidateID"))
    return staging.groupBy(JA.BATCH_COL).agg(
        F.count(F.lit(1)).alias("ROW_COUNT"),
        F.approx_count_distinct(cand, rsd).alias("_est"),
    ).select(JA.BATCH_COL, F.col("ROW_COUNT").cast("long"),
             F.least(F.col("_est"), F.col("ROW_COUNT")).cast("long").alias("CANDIDATES_EST"))


def top_sub_sources(staging: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent sub-source names of each extract date."""
    counts = (
        staging.select(JA.BATCH_COL, fold(clean("SourceReferringValue")).alias("NAME_KEY"))
        .where(F.col("NAME_KEY").isNotNull())
        .groupBy(JA.BATCH_COL, "NAME_KEY").agg(F.count(F.lit(1)).alias("ROW_COUNT"))
    )
    w = Window.partitionBy(JA.BATCH_COL).orderBy(F.col("ROW_COUNT").desc(), F.col("NAME_KEY"))
    return counts.withColumn("RANK", F.row_number().over(w)).where(F.col("RANK") <= k) \
        .select(JA.BATCH_COL, F.col("RANK").cast("int"), "NAME_KEY", F.col("ROW_COUNT").cast("long"))


def comparable_rows(staging: DataFrame, key: Column | None = None) -> DataFrame:
    """Per extract date and key: the typed payload with names instead of lookup IDs, and ``_problem``.

    Rows are reduced as the load reduces them; NULL keys are kept as one group per date.
    """
    lookups = [s for s in JA.PAYLOAD_SPECS if s.rule == "lookup"]
    names = {f"_n_{s.target}": fold(clean(s.source)) for s in lookups}
    typed = conform(latest_rows(staging, key=key).withColumns(names), [s for s in JA.PAYLOAD_SPECS if s.rule != "lookup"],
                    keep=["_key", JA.BATCH_COL, "_problem", *names], enforce=False)
    return typed.withColumnsRenamed({f"_n_{s.target}": s.target for s in lookups})


NAMED_PAYLOAD = [ColumnSpec(s.target, s.source, "bounded", 510) if s.rule == "lookup" else s for s in JA.PAYLOAD_SPECS]


def batch_to_batch_diff(staging: DataFrame) -> DataFrame:
    """Keys new, changed, unchanged or dropped between consecutive extract dates.

    Staging is read once and only keys and hashes of rows are shuffled.  One window per key
    over its dates, of which there is one row each, shows the date before and after; counts per
    pair of dates then tell which pairs are consecutive.  A date with a value that breaks a
    strict rule has the status 'invalid' instead.
    """
    plain = [s for s in JA.PAYLOAD_SPECS if s.rule != "lookup"]
    names = {s.target: fold(clean(s.source)) for s in JA.PAYLOAD_SPECS if s.rule == "lookup"}
    given = {f"_g_{s.target}": clean(s.source).isNotNull() for s in JA.STRICT_SPECS}
    marks = {"_key": app_key(), "_fp": F.unhex(row_fingerprint(JA.STAGING_TEXT_COLUMNS))}
    typed = conform(staging.withColumns(names | given | marks), plain, keep=[JA.BATCH_COL, JA.LOADED_COL, *names, *given, *marks], enforce=False)
    broken = F.greatest(*[F.col(f"_g_{s.target}") & F.col(s.target).isNull() for s in JA.STRICT_SPECS])
    rows = typed.select(JA.BATCH_COL, "_key", JA.LOADED_COL, "_fp", M.payload_print(NAMED_PAYLOAD).alias("_print"), broken.alias("_bad"))
    rows = rows.groupBy(JA.BATCH_COL, "_key").agg(F.max(F.struct(JA.LOADED_COL, "_fp", "_print")).alias("_hi"), F.max("_bad").alias("_bad"))

    of_key, print_ = Window.partitionBy("_key").orderBy(JA.BATCH_COL), F.col("_hi._print")
    seen = rows.select(
        F.col(JA.BATCH_COL).alias("d"), F.col("_key").isNotNull().cast("long").alias("n"), "_bad", F.lag(JA.BATCH_COL).over(of_key).alias("before"),
        (F.lag(print_).over(of_key) != print_).alias("changed"), F.lead(JA.BATCH_COL).over(of_key).alias("after"))
    came = F.struct(F.lit(True).alias("came"), F.col("before").alias("other"), "changed")
    went = F.struct(F.lit(False).alias("came"), F.col("after").alias("other"), F.lit(False).alias("changed"))
    pairs = seen.select("d", "n", "_bad", F.inline(F.array(came, went))).groupBy("d", "came", "other", "changed").agg(
        F.sum("n").alias("n"), F.max("_bad").alias("_bad"))

    in_order = Window.orderBy(F.unix_date("d"))
    dated = pairs.withColumns({"prev": F.max("d").over(in_order.rangeBetween(Window.unboundedPreceding, -1)),
                               "next": F.min("d").over(in_order.rangeBetween(1, Window.unboundedFollowing))})
    status = F.when(~F.col("other").eqNullSafe(F.col("prev")), "new").when(F.col("changed"), "changed").otherwise("unchanged")
    gone = ~F.col("other").eqNullSafe(F.col("next"))
    counts = dated.select(F.when(F.col("came") & F.col("prev").isNotNull(), F.col("d")).when(~F.col("came") & gone, F.col("next")).alias(JA.BATCH_COL),
                          F.when(F.col("came"), status).otherwise("dropped").alias("STATUS"), "n", (F.col("came") & F.col("_bad")).alias("_bad"))
    counts = counts.where(F.col(JA.BATCH_COL).isNotNull()).groupBy(JA.BATCH_COL, "STATUS").agg(F.sum("n").alias("KEYS"), F.max("_bad").alias("_bad"))
    invalid = F.max("_bad").over(Window.partitionBy(JA.BATCH_COL))
    return counts.withColumn("_invalid", invalid).where(F.col("_invalid") | (F.col("KEYS") > 0)).select(
        JA.BATCH_COL, F.when(F.col("_invalid"), "invalid").otherwise(F.col("STATUS")).alias("STATUS"),
        F.when(~F.col("_invalid"), F.col("KEYS")).alias("KEYS")).distinct()


def application_history(staging: DataFrame) -> DataFrame:
    """Every version of every application: its payload and the extract dates between which it was valid.

    A row that differs from the version before it, by the rule of change detection, closes
    that version and opens the next.  A date on which a key has a problem is skipped for
    that key; applications missing from later extracts stay open.
    """
    rows = comparable_rows(staging).where(F.col("_key").isNotNull() & F.col("_problem").isNull())
    rows = rows.withColumn("_print", M.payload_print(NAMED_PAYLOAD))
    of_key = Window.partitionBy("_key").orderBy(JA.BATCH_COL)
    before = F.lag("_print").over(of_key)
    opened = rows.withColumn("_opens", before.isNull() | (before != F.col("_print"))).where("_opens")
    named = {s.id_column: f"{s.table}_NAME" for s in JA.LOOKUPS}
    return opened.select(F.col("_key").alias("APP_KEY"), F.col(JA.BATCH_COL).alias("VALID_FROM"),
                         F.lead(JA.BATCH_COL).over(of_key).alias("VALID_TO"),
                         *[F.col(c).alias(named.get(c, c)) for c in JA.PAYLOAD_COLUMNS])


def loaded_rows(staging: DataFrame, control: DataFrame) -> DataFrame:
    """Staging rows with a key that were there when their date was last loaded into the application table, with ``_key``."""
    loaded = control.where((fold(F.col("TARGET_TBL_NAME")) == JA.TARGET_TABLE) & (fold(F.col("SRC_TBL_NAME")) == JA.SOURCE_TABLE.upper()))
    loaded = loaded.groupBy(F.col("SRC_FILE_DATE").alias(JA.BATCH_COL)).agg(F.max("SRC_TBL_LOAD_DATETM").alias("_until"))
    rows = staging.join(loaded, JA.BATCH_COL).where(F.col(JA.LOADED_COL) <= F.col("_until")).withColumn("_key", merge_key())
    return rows.where(F.col("_key").isNotNull())


def expected_rows(staging: DataFrame, control: DataFrame) -> DataFrame:
    """The raw row that each loaded application should show: that of its latest date, there the latest delivered.

    Applications with several different such rows are left out.
    """
    print_ = F.unhex(row_fingerprint(JA.STAGING_TEXT_COLUMNS))
    backwards = [-F.unix_date(JA.BATCH_COL), -F.expr(M.EPOCH_MICROS.format(c=JA.LOADED_COL))]
    newest = loaded_rows(staging, control).groupBy("_key").agg(
        F.max(F.struct(JA.BATCH_COL, JA.LOADED_COL, print_.alias("p"), F.struct(*JA.STAGING_TEXT_COLUMNS).alias("r"))).alias("_hi"),
        F.min(F.struct(*[c.alias(f"o{i}") for i, c in enumerate(backwards)], print_.alias("p"))).alias("_lo"))
    # the greatest and the least fingerprint at the newest time differ if there are different rows
    return newest.where("_hi.p = _lo.p").select("_key", *[
        F.col("_hi.r" if c in JA.STAGING_TEXT_COLUMNS else "_hi").getField(c).alias(c) for c in JA.STAGING_COLUMNS])


def agreement_with_extract(staging: DataFrame, job_app: DataFrame, control: DataFrame, members: DataFrame, ids: tuple) -> DataFrame:
    """Per payload column: loaded applications found in the application table, and those whose value differs.

    What an application should hold is its row of ``expected_rows``.  The row for the key
    column counts applications that are missing.
    """
    expected = expected_rows(staging, control)
    strict = [s for s in JA.PAYLOAD_SPECS if s.strict]
    given = expected.withColumns({f"_g_{s.target}": clean(s.source).isNotNull() for s in strict})
    typed = conform(LK.lookup_enrich(given, JA.LOOKUPS, members), JA.COLUMN_SPECS,
                    {"src_sys_id": ids[0], "sub_src_sys_id": ids[1]}, keep=[f"_g_{s.target}" for s in strict], enforce=False)
    pairs = M.match_on_key(job_app, typed, JA.KEY_COLUMNS, "right")

    def wrong(s: ColumnSpec) -> Column:
        broken = F.col(f"s._g_{s.target}") & F.col(f"s.{s.target}").isNull() if s.strict else F.lit(False)
        return M.differs(F.col(f"t.{s.target}"), F.col(f"s.{s.target}"), s.kind) | broken

    per_key = pairs.groupBy(*[F.col(f"s.{c}") for c in (M.MATCH_KEY, *JA.KEY_COLUMNS[1:])]).agg(
        F.max(F.col("t._tp").isNotNull()).alias("_found"), *[F.max(wrong(s)).alias(s.target) for s in JA.PAYLOAD_SPECS])
    totals = per_key.agg(F.count(F.lit(1)).alias("_all"), F.count_if("_found").alias("_n"),
                         *[F.count_if(F.col("_found") & F.col(c)).alias(c) for c in JA.PAYLOAD_COLUMNS])
    lines = [F.struct(F.lit(c).alias("COLUMN_NAME"), F.col("_n").alias("KEYS"), F.col(c).alias("DIFFERENT")) for c in JA.PAYLOAD_COLUMNS]
    missing = F.struct(F.lit("JOB_APP_ID").alias("COLUMN_NAME"), F.col("_all").alias("KEYS"), (F.col("_all") - F.col("_n")).alias("DIFFERENT"))
    return totals.select(F.inline(F.array(missing, *lines)))


# ------------------------------------------------------------------ control
def pending_by_target(staging: DataFrame, stats: DataFrame, control: DataFrame) -> DataFrame:
    """Every pending (target, date) with its reason and late-row count."""
    pend = pending_dates(stats, control, JA.TARGETS, JA.SOURCE_TABLE)
    rows = staging.groupBy(F.col(JA.BATCH_COL).alias("SRC_FILE_DATE"), JA.LOADED_COL).agg(F.count(F.lit(1)).alias("_n"))
    counted = (F.col("REASON") == "new") | F.col("RECORDED_LOAD").isNull() | (F.col(JA.LOADED_COL) > F.col("RECORDED_LOAD"))
    late = (
        rows.join(pend.select("TARGET_TBL_NAME", "SRC_FILE_DATE", "REASON", "RECORDED_LOAD"), "SRC_FILE_DATE")
        .groupBy("TARGET_TBL_NAME", "SRC_FILE_DATE")
        .agg(F.sum(F.when(counted, F.col("_n")).otherwise(0)).cast("long").alias("LATE_ROWS"))
    )
    return pend.join(late, ["TARGET_TBL_NAME", "SRC_FILE_DATE"], "left").select(
        "TARGET_TBL_NAME", "SRC_FILE_DATE", "REASON", F.col("SRC_TBL_REC_CNT").cast("long"),
        F.coalesce("LATE_ROWS", F.lit(0)).cast("long").alias("LATE_ROWS"),
    )


def control_status(control: DataFrame) -> DataFrame:
    """Per target and source: dates loaded, last date, flagged dates, rows processed."""
    return control.groupBy("TARGET_TBL_NAME", "SRC_TBL_NAME").agg(
        F.count(F.lit(1)).cast("long").alias("LOADED_DATES"),
        F.max("SRC_FILE_DATE").alias("LAST_FILE_DATE"),
        F.count_if(F.coalesce(F.col("REPROCESS_FLAG"), F.lit(0)) == 1).cast("long").alias("FLAGGED_DATES"),
        F.sum("SRC_TBL_REC_CNT").cast("long").alias("ROWS_PROCESSED"),
        F.max("TARGET_TBL_LOAD_DATETM").alias("LAST_TARGET_LOAD"),
    )


def _main_control(control: DataFrame, source: bool = False) -> DataFrame:
    c = control.where(F.col("TARGET_TBL_NAME") == JA.TARGET_TABLE)
    if source:
        c = c.where(F.col("SRC_TBL_NAME") == JA.SOURCE_TABLE)
    return c


def control_vs_staging(control: DataFrame, staging: DataFrame) -> DataFrame:
    """Recorded rows per loaded date against the rows staging holds now.

    Staging is reduced to per-date counts and per-(date, recorded time) late
    counts with the control table; the join back is NULL-safe
    so a control row without a recorded time still gets its staged count.
    """
    c = _main_control(control).select("SRC_FILE_DATE", "SRC_TBL_REC_CNT", "SRC_TBL_LOAD_DATETM")
    times = c.select("SRC_FILE_DATE", "SRC_TBL_LOAD_DATETM").distinct()
    rows = staging.select(F.col(JA.BATCH_COL).alias("SRC_FILE_DATE"), JA.LOADED_COL)
    per = (
        rows.join(times, "SRC_FILE_DATE")
        .groupBy("SRC_FILE_DATE", "SRC_TBL_LOAD_DATETM")
        .agg(F.count(F.lit(1)).alias("STAGED"),
             F.count_if(F.col(JA.LOADED_COL) > F.col("SRC_TBL_LOAD_DATETM")).alias("STAGED_AFTER_LOAD"))
    )
    cond = (c["SRC_FILE_DATE"] == per["SRC_FILE_DATE"]) & c["SRC_TBL_LOAD_DATETM"].eqNullSafe(per["SRC_TBL_LOAD_DATETM"])
    j = c.join(per, cond, "left")
    staged = F.coalesce(per["STAGED"], F.lit(0))
    return j.select(
        c["SRC_FILE_DATE"],
        c["SRC_TBL_REC_CNT"].cast("long").alias("RECORDED"),
        staged.cast("long").alias("STAGED"),
        F.coalesce(per["STAGED_AFTER_LOAD"], F.lit(0)).cast("long").alias("STAGED_AFTER_LOAD"),
        (c["SRC_TBL_REC_CNT"] - staged).cast("long").alias("DIFF"),
    )


def late_redeliveries(staging: DataFrame, control: DataFrame) -> DataFrame:
    """Per loaded date, the staging rows delivered after it was loaded."""
    c = _main_control(control, source=True).where(F.col("SRC_TBL_LOAD_DATETM").isNotNull()) \
        .select(F.col("SRC_FILE_DATE").alias(JA.BATCH_COL), F.col("SRC_TBL_LOAD_DATETM").alias("RECORDED_LOAD"))
    return late_rows_summary(staging.join(c, JA.BATCH_COL))


def late_rows_summary(joined: DataFrame) -> DataFrame:
    """Late rows per date from staging rows joined to their recorded load time."""
    late = joined.where(F.col(JA.LOADED_COL) > F.col("RECORDED_LOAD"))
    return late.groupBy(JA.BATCH_COL).agg(
        F.count(F.lit(1)).cast("long").alias("LATE_ROWS"),
        F.count_distinct(F.upper(clean(JA.RAW_KEY))).cast("long").alias("LATE_KEYS"),
        F.min(JA.LOADED_COL).alias("FIRST_LATE"),
        F.max(JA.LOADED_COL).alias("LAST_LATE"),
        F.max("RECORDED_LOAD").alias("RECORDED_LOAD"),
    )


# ---------------------------------------------------------------------- log
def load_runs(log: DataFrame) -> DataFrame:
    """Runs rebuilt from the log: a run starts at a START of the batch check."""
    ev = log.withColumn("_ev", F.upper(F.col("EventName")))
    is_start = (F.col("_ev") == "START") & F.coalesce(F.col("EVENT_SQL_STATEMENT").startswith("EXEC"), F.lit(False))
    w = Window.partitionBy("TASK_NAME", "SRC_FILE_DATE").orderBy("EVENT_TIME", F.col("_start").desc()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    runs = ev.withColumn("_start", is_start).withColumn("_run", F.sum(F.col("_start").cast("int")).over(w)) \
        .where(F.col("_run") > 0)
    merge_end = (F.col("_ev") == "END") & (F.col("EVENT_SQL_STATEMENT") == "MERGE")
    per = runs.groupBy("TASK_NAME", "SRC_FILE_DATE", "_run").agg(
        F.min("EVENT_TIME").alias("RUN_START"),
        F.max("EVENT_TIME").alias("RUN_END"),
        F.max(F.col("_ev").isin("FAILED", "ERROR")).alias("_failed"),
        F.max(F.when(merge_end, F.col("EVENT_TIME"))).alias("_merge_time"),
        F.max(F.when(merge_end, F.struct("EVENT_TIME", "RecordsInserted", "RecordsUpdated"))).alias("_merge"),
        F.collect_list(F.when((F.col("_ev") == "END") & (F.col("Message") == ""), F.col("EVENT_TIME"))).alias("_ends"),
    )
    ok = F.exists("_ends", lambda t: F.col("_merge_time").isNotNull() & (t > F.col("_merge_time")))
    return per.select(
        "TASK_NAME", "SRC_FILE_DATE", "RUN_START", "RUN_END",
        (F.expr("timestampdiff(MICROSECOND, RUN_START, RUN_END)") / 1e6).cast("double").alias("DURATION_SECONDS"),
        F.when(F.col("_failed"), "FAILED").when(ok, "SUCCEEDED").otherwise("INCOMPLETE").alias("OUTCOME"),
        F.coalesce(F.col("_merge.RecordsInserted"), F.lit(0)).cast("long").alias("INSERTED"),
        F.coalesce(F.col("_merge.RecordsUpdated"), F.lit(0)).cast("long").alias("UPDATED"),
    )


def failed_runs(log: DataFrame) -> DataFrame:
    """ERROR events and whether a later successful END of the task and date exists."""
    ev = log.withColumn("_ev", F.upper(F.col("EventName")))
    errors = ev.where(F.col("_ev") == "ERROR").select(
        "TASK_NAME", "SRC_FILE_DATE", F.col("EVENT_TIME").alias("ERROR_TIME"), F.col("Message").alias("ERROR_TEXT"))
    good = (F.coalesce(F.col("RecordsInserted"), F.lit(0)) + F.coalesce(F.col("RecordsUpdated"), F.lit(0)) > 0) \
        | (F.col("Message") == "")
    ends = ev.where((F.col("_ev") == "END") & good).groupBy("TASK_NAME", "SRC_FILE_DATE") \
        .agg(F.max("EVENT_TIME").alias("_last_end"))
    j = errors.join(ends, ["TASK_NAME", "SRC_FILE_DATE"], "left")
    return j.select("TASK_NAME", "SRC_FILE_DATE", "ERROR_TIME", "ERROR_TEXT",
                    F.coalesce(F.col("_last_end") > F.col("ERROR_TIME"), F.lit(False)).alias("RECOVERED"))


# --------------------------------------------------------------- lookups
def _keyed_lookup(members: DataFrame, table: str) -> DataFrame:
    return LK.keyed_members(members).where(F.col("_lt") == table)


def lookup_duplicates(members: DataFrame) -> DataFrame:
    """Members of one lookup sharing a folded name."""
    return (
        members.groupBy(LK.LOOKUP, fold(F.col(LK.TYP_NAME)).alias("NAME_KEY"))
        .agg(F.count(F.lit(1)).cast("long").alias("MEMBERS"), F.min(LK.TYP_ID).alias("MIN_ID"),
             F.max(LK.TYP_ID).alias("MAX_ID"))
        .where(F.col("MEMBERS") > 1)
    )


def enriched_ids(staging: DataFrame, members: DataFrame) -> DataFrame:
    """Every staging row with its seven lookup IDs."""
    out = LK.lookup_enrich(staging, JA.LOOKUPS, members)
    return out.select(*ROW_ID, *[F.col(f"_id_{s.id_column}").alias(s.id_column) for s in JA.LOOKUPS])


def unresolved_names(staging: DataFrame, members: DataFrame) -> DataFrame:
    """Names in staging that match no member of their lookup."""
    packed = F.array(*[F.struct(F.lit(s.table).alias(LK.LOOKUP), F.upper(F.coalesce(clean(s.source), F.lit(""))).alias("NAME_KEY"))
                       for s in JA.LOOKUPS])
    names = staging.select(JA.BATCH_COL, F.inline(packed)).groupBy(LK.LOOKUP, "NAME_KEY").agg(
        F.count(F.lit(1)).cast("long").alias("ROW_COUNT"), F.count_distinct(JA.BATCH_COL).cast("long").alias("DATES"))
    existing = LK.keyed_members(members).where(F.col("NAME_KEY").isNotNull()).select(F.col("_lt").alias(LK.LOOKUP), "NAME_KEY")
    return names.join(existing.distinct(), [LK.LOOKUP, "NAME_KEY"], "left_anti")


def orphan_ids(job_app: DataFrame, members: DataFrame) -> DataFrame:
    """Lookup IDs in the application table that no member of their lookup has."""
    packed = F.array(*[F.struct(F.lit(s.id_column).alias("ID_COLUMN"), F.lit(s.table).alias(LK.LOOKUP),
                                F.col(s.id_column).cast("int").alias(LK.TYP_ID)) for s in JA.LOOKUPS])
    ids = job_app.select(F.inline(packed)).where(F.col(LK.TYP_ID).isNotNull()) \
        .groupBy("ID_COLUMN", LK.LOOKUP, LK.TYP_ID).agg(F.count(F.lit(1)).cast("long").alias("ROW_COUNT"))
    existing = LK.keyed_members(members).select(F.col("_lt").alias(LK.LOOKUP), LK.TYP_ID).distinct()
    return ids.join(existing, [LK.LOOKUP, LK.TYP_ID], "left_anti") \
        .select("ID_COLUMN", LK.LOOKUP, LK.TYP_ID, "ROW_COUNT")


# ---------------------------------------------------------- application table
def _member_names(members: DataFrame, table: str, alias: str) -> DataFrame:
    """ID → name of one lookup (lowest-ID name when IDs repeat)."""
    return _keyed_lookup(members, table).groupBy(LK.TYP_ID).agg(F.min(LK.TYP_NAME).alias(alias))


def offer_status_summary(job_app: DataFrame, members: DataFrame) -> DataFrame:
    """Applications and total base pay per offer status."""
    per = job_app.groupBy("JOB_OFFR_STAT_TYP_ID").agg(
        F.count(F.lit(1)).cast("long").alias("APPLICATIONS"),
        F.sum("JOB_OFFR_BASE_AMT_LOCAL").cast("decimal(38,4)").alias("BASE_PAY_TOTAL"),
    )
    names = _member_names(members, "JOB_OFFR_STAT_TYP", "OFFER_STATUS")
    return per.join(names, per["JOB_OFFR_STAT_TYP_ID"] == names[LK.TYP_ID], "left").select(
        "JOB_OFFR_STAT_TYP_ID", "OFFER_STATUS", "APPLICATIONS", "BASE_PAY_TOTAL")


def readable_applications(job_app: DataFrame, members: DataFrame, src_sys: DataFrame, sub_src_sys: DataFrame,
                          employees: DataFrame) -> DataFrame:
    """The application table with names in place of IDs, and with the names of managers and referrers.

    Every row stays, also without a match.  IDs without a match get no name; employee IDs are compared as numbers.
    """
    out = job_app
    names = {"JOB_APP_SRC_SYS_ID": (src_sys, "SRC_SYS_ID", "SRC_SYS_NAME"), "JOB_APP_SUB_SRC_SYS_ID": (sub_src_sys, "SUB_SRC_SYS_ID", "SUB_SRC_SYS_NAME")}
    replaced = {c: name for c, (_, _, name) in names.items()}
    for spec in JA.LOOKUPS:
        names[spec.id_column] = _keyed_lookup(members, spec.table), LK.TYP_ID, LK.TYP_NAME
        replaced[spec.id_column] = spec.id_column.removesuffix("_ID") + "_NAME"
    for column, (table, key, name) in names.items():
        found = table.groupBy(F.col(key).cast("long").alias("_id")).agg(F.min(name).alias(replaced[column]))
        out = out.join(found, F.col(column).cast("long") == F.col("_id"), "left").drop("_id")
    people = employees.select(F.col("EMP_ID").cast("string").alias("_id"), "DISPLAY_NAME")
    persons = {"MGR_EMP_ID": "MGR_NAME", "REFRL_EMP_ID": "REFRL_NAME"}
    for column, name in persons.items():
        digits = F.when(F.col(column).rlike(r"^[0-9]+\z"), F.regexp_replace(column, "^0+(?=[0-9])", ""))
        out = out.withColumn("_emp", digits).join(people.withColumnRenamed("DISPLAY_NAME", name), F.col("_emp") == F.col("_id"), "left").drop("_id", "_emp")
    return out.select(*[x for c in JA.TYPED_COLUMNS for x in ([replaced[c]] if c in replaced else [c, persons[c]] if c in persons else [c])])


def requisition_funnel(job_app: DataFrame) -> DataFrame:
    """Applications reaching each hiring stage, per requisition.

    A requisition may hold a large share of all rows; partial aggregation
    combines its counts map-side, and distinct candidates are first reduced per
    (requisition, candidate) so no task sees the hot requisition's raw rows.
    """
    cand = fold(F.col("CAND_ID"))
    per = job_app.groupBy("JOB_REQN_ID").agg(
        F.count(F.lit(1)).alias("APPLICATIONS"),
        F.count_if(F.col("REACH_RECRUIT_SCREEN_FLAG") == 1).alias("RECRUITER_SCREENED"),
        F.count_if(F.col("REACH_MGR_SCREEN_FLAG") == 1).alias("MANAGER_SCREENED"),
        F.count_if(F.col("REACH_MGR_REVIEW_FLAG") == 1).alias("MANAGER_REVIEWED"),
        F.count_if(F.col("JOB_OFFR_SENT_DATE").isNotNull()).alias("OFFERS_SENT"),
        F.count_if(F.col("JOB_OFFR_ACCPT_DATE").isNotNull()).alias("OFFERS_ACCEPTED"),
    )
    cands = job_app.select("JOB_REQN_ID", cand.alias("_c")).where(F.col("_c").isNotNull()).distinct() \
        .groupBy("JOB_REQN_ID").agg(F.count(F.lit(1)).alias("CANDIDATES"))
    j = per.join(cands, per["JOB_REQN_ID"].eqNullSafe(cands["JOB_REQN_ID"]), "left").drop(cands["JOB_REQN_ID"])
    cols = ["APPLICATIONS", "RECRUITER_SCREENED", "MANAGER_SCREENED", "MANAGER_REVIEWED", "OFFERS_SENT", "OFFERS_ACCEPTED"]
    return j.select("JOB_REQN_ID", *[F.col(c).cast("long").alias(c) for c in cols],
                    F.coalesce("CANDIDATES", F.lit(0)).cast("long").alias("CANDIDATES"))


def source_channel_conversion(job_app: DataFrame, members: DataFrame) -> DataFrame:
    """Applications, offers, acceptances and acceptance rate per channel."""
    src = _member_names(members, "JOB_APP_SRC_REF_TYP", "SOURCE_TYPE")
    ref = _member_names(members, "JOB_APP_SRC_REFRL_TYP", "REFERRAL_TYPE")
    per = job_app.groupBy("JOB_APP_SRC_REF_TYP_ID", "JOB_APP_SRC_REFRL_TYP_ID").agg(
        F.count(F.lit(1)).alias("A"), F.count_if(F.col("JOB_OFFR_SENT_DATE").isNotNull()).alias("O"),
        F.count_if(F.col("JOB_OFFR_ACCPT_DATE").isNotNull()).alias("C"))
    j = per.join(src, per["JOB_APP_SRC_REF_TYP_ID"] == src[LK.TYP_ID], "left").drop(LK.TYP_ID) \
        .join(ref, per["JOB_APP_SRC_REFRL_TYP_ID"] == ref[LK.TYP_ID], "left").drop(LK.TYP_ID)
    out = j.groupBy("SOURCE_TYPE", "REFERRAL_TYPE").agg(
        F.sum("A").cast("long").alias("APPLICATIONS"), F.sum("O").cast("long").alias("OFFERS"),
        F.sum("C").cast("long").alias("ACCEPTED"))
    return out.withColumn("ACCEPT_RATE", F.when(F.col("OFFERS") > 0, F.col("ACCEPTED") / F.col("OFFERS")).cast("double"))


def candidate_multi_applications(job_app: DataFrame) -> DataFrame:
    """Candidates with at least two applications."""
    return (
        job_app.where(F.col("CAND_ID").isNotNull())
        .groupBy(fold(F.col("CAND_ID")).alias("CAND_KEY"))
        .agg(F.count(F.lit(1)).cast("long").alias("APPLICATIONS"),
             F.count_distinct("JOB_REQN_ID").cast("long").alias("REQUISITIONS"),
             F.max(F.col("JOB_OFFR_ACCPT_DATE").isNotNull()).alias("ANY_ACCEPTED"))
        .where(F.col("APPLICATIONS") >= 2)
    )


def base_pay_by_currency(job_app: DataFrame) -> DataFrame:
    """Offered base pay per offer currency, without conversion."""
    amt = F.col("JOB_OFFR_BASE_AMT_LOCAL")
    return job_app.where(amt.isNotNull()).groupBy("JOB_OFFR_SAL_CURRN_CODE").agg(
        F.count(F.lit(1)).cast("long").alias("OFFERS"), F.sum(amt).cast("decimal(38,4)").alias("TOTAL"),
        F.min(amt).alias("MIN_AMT"), F.max(amt).alias("MAX_AMT"), F.avg(amt).cast("double").alias("AVG_AMT"))


OPEN_STATUSES = ("OPEN", "OFFER EXTENDED")


def stale_open_applications(job_app: DataFrame, members: DataFrame, ref_date: dt.date, days: int = 90) -> DataFrame:
    """Open applications idle for more than ``days`` days before ``ref_date``."""
    open_ids = _keyed_lookup(members, "JOB_OFFR_STAT_TYP").where(F.col("NAME_KEY").isin(*OPEN_STATUSES)) \
        .select(F.col(LK.TYP_ID).alias("_sid")).distinct()
    idle = F.datediff(F.lit(ref_date), F.col("JOB_APP_UPDATE_DATE"))
    return (
        job_app.join(open_ids, job_app["JOB_OFFR_STAT_TYP_ID"] == open_ids["_sid"], "left_semi")
        .where(F.col("JOB_APP_UPDATE_DATE").isNotNull() & (idle > days))
        .select(*JA.KEY_COLUMNS, "JOB_REQN_ID", "JOB_APP_UPDATE_DATE", idle.cast("int").alias("DAYS_IDLE"))
    )


def time_to_offer_quantiles(job_app: DataFrame, members: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles of days from application to offer per source type.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy), so a source type holding most rows costs a sketch, not a sort.
    """
    src = _member_names(members, "JOB_APP_SRC_REF_TYP", "SOURCE_TYPE")
    rows = job_app.where(F.col("JOB_APP_CREATE_DATE").isNotNull() & F.col("JOB_OFFR_SENT_DATE").isNotNull()) \
        .select("JOB_APP_SRC_REF_TYP_ID", F.datediff("JOB_OFFR_SENT_DATE", "JOB_APP_CREATE_DATE").alias("DAYS"))
    j = rows.join(src, rows["JOB_APP_SRC_REF_TYP_ID"] == src[LK.TYP_ID], "left")
    q = F.percentile_approx("DAYS", [0.25, 0.5, 0.75], accuracy)
    return j.groupBy("SOURCE_TYPE").agg(F.count(F.lit(1)).cast("long").alias("OFFERS"), q.alias("_q")).select(
        "SOURCE_TYPE", "OFFERS", F.col("_q")[0].cast("int").alias("P25"), F.col("_q")[1].cast("int").alias("P50"),
        F.col("_q")[2].cast("int").alias("P75"))
