"""Keyed merge of a prepared batch into a current-state table.

The batch is reduced to one row per key with a single partial aggregation,
matched to the target on a folded key, compared column by column with
NULL sentinels, and merged by rewriting the target as a new version.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.cleanse import NULL_DATE, fold, folded, row_fingerprint
from keelson.operators.conform import DATE, TEXT

INSERT, UPDATE = "INSERT", "UPDATE"
ACTION = "MergeAction"
MATCH_KEY = "_mk"
BATCH_KEY = "_batch_"

EPOCH_MICROS = "timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{c}`)"


def latest_per_key(batch: DataFrame, key: Column, order_col: str, row_cols: Sequence[str],
                   flags: Mapping[str, Column] | None = None, key_name: str = "_key",
                   by: Sequence[str] = ()) -> DataFrame:
    """One row per key (and values of ``by``): the row with the greatest ``order_col``.

    Exact repeats count once.  ``_conflict`` is true when different rows share
    the key's greatest ``order_col``: then the greatest and the least fingerprint
    at that time differ.  ``max`` and ``min`` combine map-side, so a key holding a
    large share of the batch never gathers its rows in one task.  ``flags`` are
    per-row values aggregated with ``max``.  NULL keys form one group like any
    other key, named ``key_name``.
    """
    flags = dict(flags or {})
    carried = [c for c in row_cols if c not in by]
    micros, print_ = F.expr(EPOCH_MICROS.format(c=order_col)), F.unhex(row_fingerprint([c for c in carried if c != order_col]))
    return (
        batch.withColumn(key_name, key)
        .groupBy(*by, key_name)
        .agg(
            F.max(F.struct(F.col(order_col).alias("t"), print_.alias("p"),
                           F.struct(*[F.col(c) for c in carried]).alias("r"))).alias("_hi"),
            F.min(F.struct((-micros).alias("t"), print_.alias("p"))).alias("_lo"),
            F.count(F.lit(1)).alias("_rows"),
            *[F.max(c).alias(n) for n, c in flags.items()],
        )
        .select(
            key_name,
            *[F.col(c) if c in by else F.col("_hi.r").getField(c).alias(c) for c in row_cols],
            (F.col("_hi.p") != F.col("_lo.p")).alias("_conflict"),
            "_rows",
            *flags.keys(),
        )
    )


def differs(t: Column, s: Column, kind: str, strict: bool = False, fold_case: bool = True) -> Column:
    """True when two values differ.

    Default: NULL is replaced by '' (text), 1900-01-01 (dates) or 0 (numbers)
    and text compares ignoring case and trailing spaces.  ``strict``: NULL equals
    only NULL; ``fold_case=False``: text compares exactly.
    """
    if strict:
        if kind == TEXT and fold_case:
            return ~fold(t).eqNullSafe(fold(s))
        return ~t.eqNullSafe(s)
    if kind == TEXT:
        tt, ss = F.coalesce(t, F.lit("")), F.coalesce(s, F.lit(""))
        if fold_case:
            tt, ss = fold(tt), fold(ss)
        return tt != ss
    if kind == DATE:
        z = F.lit(NULL_DATE).cast("date")
        return F.coalesce(t, z) != F.coalesce(s, z)
    return F.coalesce(t, F.lit(0)) != F.coalesce(s, F.lit(0))


def changed(payload: Sequence, t: str = "t", s: str = "s", strict: bool = False, fold_case: bool = True) -> Column:
    """OR of ``differs`` over payload specs of two aliased frames."""
    out = F.lit(False)
    for spec in payload:
        out = out | differs(F.col(f"{t}.{spec.target}"), F.col(f"{s}.{spec.target}"), spec.kind, strict, fold_case)
    return out


def _prep(df: DataFrame, id_col: str, marker: str) -> DataFrame:
    return df.withColumn(MATCH_KEY, fold(F.col(id_col))).withColumn(marker, F.lit(True))


def _cond(keys: Sequence[str]) -> Column:
    c = F.col(f"t.{MATCH_KEY}") == F.col(f"s.{MATCH_KEY}")
    for k in keys[1:]:
        c = c & (F.col(f"t.{k}") == F.col(f"s.{k}"))
    return c


def match_on_key(target: DataFrame, source: DataFrame, keys: Sequence[str], how: str = "full_outer") -> DataFrame:
    """Target and source paired on the key; the first key compares folded.

    NULL in any key part never matches.  Columns are reachable as ``t.<col>``
    and ``s.<col>``; ``t._tp`` and ``s._sp`` mark presence.
    """
    t = _prep(target, keys[0], "_tp").alias("t")
    s = _prep(source, keys[0], "_sp").alias("s")
    return t.join(s, _cond(keys), how)


def match_sides(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys with ``SIDE`` 'both', 'batch' or 'table'."""
    j = match_on_key(target, source, keys)
    both = F.col("t._tp").isNotNull() & F.col("s._sp").isNotNull()
    side = F.when(both, "both").when(F.col("t._tp").isNotNull(), "table").otherwise("batch")
    return j.select(
        *[F.when(F.col("t._tp").isNotNull(), F.col(f"t.{k}")).otherwise(F.col(f"s.{k}")).alias(k) for k in keys],
        side.alias("SIDE"),
    )


def detect_changes(target: DataFrame, source: DataFrame, keys: Sequence[str], payload: Sequence,
                   strict: bool = False, fold_case: bool = True) -> DataFrame:
    """For each target row matched by the batch: its key and ``CHANGED``."""
    j = match_on_key(target, source, keys, "inner")
    return j.select(*[F.col(f"t.{k}").alias(k) for k in keys],
                    changed(payload, strict=strict, fold_case=fold_case).alias("CHANGED"))


def audit_values(run_time: Column, login: Column) -> dict[str, Column]:
    return {
        "ETL_CREATE_DATETM": run_time,
        "ETL_CREATE_EMP_LOGIN_NAME": login,
        "ETL_UPDATE_DATETM": run_time,
        "ETL_UPDATE_EMP_LOGIN_NAME": login,
    }


def audit_stamp(df: DataFrame, run_time: Column, login: Column) -> DataFrame:
    """``df`` with all four audit columns set to the run's time and login."""
    return df.withColumns(audit_values(run_time, login))


def payload_print(payload: Sequence, prefix: str = "") -> Column:
    """Hash of the values that change detection compares; equal for rows that count as unchanged."""
    values = [folded(F.col(f"{prefix}{p.target}"), p.kind) for p in payload]
    return F.struct(F.xxhash64(*values), F.hash(*values))


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], payload: Sequence,
                 run_time: Column, login: Column, keep_created: bool = False, strict: bool = False,
                 fold_case: bool = True, change: Column | None = None, **marks: Column) -> DataFrame:
    """The target after upserting the batch, with ``MergeAction`` per row.

    New keys are inserted; a matched row is overwritten in every payload column
    (NULLs included) only when it changed; key columns are never rewritten;
    nothing is deleted.  Inserted and updated rows get the run's audit values;
    with ``keep_created`` an update leaves the two create values.  ``change``
    replaces the comparison of target (``t``) and source (``s``).  Further source
    columns, and ``marks`` over both sides, come along with the name prefix ``_batch_``.
    """
    created = ("ETL_CREATE_DATETM", "ETL_CREATE_EMP_LOGIN_NAME") if keep_created else ()
    if change is None:
        change = changed(payload, strict=strict, fold_case=fold_case)
    new = F.col("t._tp").isNull()
    j = match_on_key(target, source, keys).withColumn(
        "_act", F.when(new, F.lit(INSERT)).when(F.col("s._sp").isNotNull() & change, F.lit(UPDATE)))
    action = F.col("_act")
    values = {k: F.when(new, F.col(f"s.{k}")).otherwise(F.col(f"t.{k}")) for k in keys}
    values |= {p.target: F.when(action.isNotNull(), F.col(f"s.{p.target}")).otherwise(F.col(f"t.{p.target}")) for p in payload}
    values |= {n: F.when(new if n in created else action.isNotNull(), v).otherwise(F.col(f"t.{n}"))
               for n, v in audit_values(run_time, login).items()}
    further = [c for c in source.columns if c not in values or c in keys]
    return j.select(*[values[c].alias(c) for c in target.columns if c in values], action.alias(ACTION),
                    *[F.col(f"s.{c}").alias(f"{BATCH_KEY}{c}") for c in further],
                    *[c.alias(f"{BATCH_KEY}{n}") for n, c in marks.items()])


def feed_batch(target: DataFrame, source: DataFrame, keys: Sequence[str], payload: Sequence) -> DataFrame:
    """``MergeAction`` and key of every batch row that a merge would insert or update.

    Only matched target rows are looked at, so the target is never rebuilt; keys and
    hashes of the payload are all that is shuffled.
    """
    source, target = [rows.select(*keys, payload_print(payload).alias("_print")) for rows in (source, target)]
    j = match_on_key(source, target, keys, "left")
    action = F.when(F.col("s._sp").isNull(), F.lit(INSERT)).when(F.col("t._print") != F.col("s._print"), F.lit(UPDATE))
    return j.select(action.alias(ACTION), *[F.col(f"t.{k}").alias(k) for k in keys]).where(F.col(ACTION).isNotNull())


def replayed(rows: DataFrame, key: str, date: str, keys: Sequence[str], payload: Sequence) -> DataFrame:
    """Rows of several dates per key as the one row that merging date after date would leave.

    A row replaces the stored one only if it changed, and rows that count as
    unchanged are alike for every comparison, so a row matters only if it differs
    from the key's row before it.  Adds ``_first`` (the payload hash of the key's
    first row, to be compared with the target), ``_first_date``, ``_again`` (whether
    a later row changed the stored one) and ``_dates`` of those later changes.  The
    key columns are those of the first row.  A key has one row per date at most.
    """
    order = Window.partitionBy(key).orderBy(date)
    rows = rows.withColumn("_print", payload_print(payload))
    rows = rows.withColumn("_before", F.lag("_print").over(order)).where(
        F.col("_before").isNull() | (F.col("_before") != F.col("_print")))
    row = F.struct(date, *[F.col(c) for c in [*keys, *[p.target for p in payload]]], "_print")
    kept = rows.groupBy(key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"),
                                 F.collect_list(F.when(F.col("_before").isNotNull(), F.col(date))).alias("_dates"))
    return kept.select(*[F.col(f"_lo.{k}") for k in keys], *[F.col(f"_hi.{p.target}") for p in payload],
                       F.col("_lo._print").alias("_first"), F.col(f"_lo.{date}").alias("_first_date"),
                       (F.size("_dates") > 0).alias("_again"), "_dates")


def table_rows(merged: DataFrame) -> DataFrame:
    """The merged table without the merge's bookkeeping columns."""
    return merged.drop(ACTION, *[c for c in merged.columns if c.startswith(BATCH_KEY)])


def merge_counts(feed: DataFrame) -> DataFrame:
    """Inserted, updated and affected row counts of a change feed."""
    return feed.agg(
        F.count_if(F.col(ACTION) == INSERT).cast("long").alias("RecordsInserted"),
        F.count_if(F.col(ACTION) == UPDATE).cast("long").alias("RecordsUpdated"),
    ).select(
        (F.col("RecordsInserted") + F.col("RecordsUpdated")).alias("RecordsAffected"),
        "RecordsInserted",
        "RecordsUpdated",
    )


CONTROL_KEY = ["TARGET_TBL_NAME", "SRC_TBL_NAME", "SRC_FILE_DATE"]
CONTROL_COLUMNS = CONTROL_KEY + [
    "TARGET_TBL_LOAD_DATETM", "SRC_TBL_LOAD_DATETM", "SRC_TBL_REC_CNT", "REPROCESS_FLAG",
    "ETL_UPDATE_DATETM", "ETL_UPDATE_EMP_LOGIN_NAME",
]


def merge_accumulate(control: DataFrame, batch_info: DataFrame, run_time: Column, login: Column) -> DataFrame:
    """Upsert control rows on (target, source, file date); names ignore case.

    ``batch_info`` holds ``TARGET_TBL_NAME, SRC_TBL_NAME, SRC_FILE_DATE,
    SRC_TBL_REC_CNT, SRC_TBL_LOAD_DATETM``.  A matched row adds the count,
    takes the new load times and update audit and clears ``REPROCESS_FLAG``;
    an unmatched batch adds a row with ``REPROCESS_FLAG`` 0.
    """
    c = control.select(*CONTROL_COLUMNS).withColumn("_ck_t", fold(F.col("TARGET_TBL_NAME"))) \
        .withColumn("_ck_s", fold(F.col("SRC_TBL_NAME"))).withColumn("_cp", F.lit(True)).alias("c")
    b = batch_info.withColumn("_ck_t", fold(F.col("TARGET_TBL_NAME"))) \
        .withColumn("_ck_s", fold(F.col("SRC_TBL_NAME"))).withColumn("_bp", F.lit(True)).alias("b")
    cond = (F.col("c._ck_t") == F.col("b._ck_t")) & (F.col("c._ck_s") == F.col("b._ck_s")) \
        & (F.col("c.SRC_FILE_DATE") == F.col("b.SRC_FILE_DATE"))
    j = c.join(b, cond, "full_outer")
    hit = F.col("c._cp").isNotNull() & F.col("b._bp").isNotNull()
    only_b = F.col("c._cp").isNull()
    out = []
    for k in CONTROL_KEY:
        out.append(F.when(only_b, F.col(f"b.{k}")).otherwise(F.col(f"c.{k}")).alias(k))
    out += [
        F.when(F.col("b._bp").isNotNull(), run_time).otherwise(F.col("c.TARGET_TBL_LOAD_DATETM")).alias("TARGET_TBL_LOAD_DATETM"),
        F.when(F.col("b._bp").isNotNull(), F.col("b.SRC_TBL_LOAD_DATETM")).otherwise(F.col("c.SRC_TBL_LOAD_DATETM")).alias("SRC_TBL_LOAD_DATETM"),
        F.when(hit, F.coalesce(F.col("c.SRC_TBL_REC_CNT"), F.lit(0)) + F.col("b.SRC_TBL_REC_CNT"))
        .when(only_b, F.col("b.SRC_TBL_REC_CNT")).otherwise(F.col("c.SRC_TBL_REC_CNT")).cast("long").alias("SRC_TBL_REC_CNT"),
        F.when(F.col("b._bp").isNotNull(), F.lit(0)).otherwise(F.col("c.REPROCESS_FLAG")).cast("short").alias("REPROCESS_FLAG"),
        F.when(F.col("b._bp").isNotNull(), run_time).otherwise(F.col("c.ETL_UPDATE_DATETM")).alias("ETL_UPDATE_DATETM"),
        F.when(F.col("b._bp").isNotNull(), login).otherwise(F.col("c.ETL_UPDATE_EMP_LOGIN_NAME")).alias("ETL_UPDATE_EMP_LOGIN_NAME"),
    ]
    return j.select(*out)
