"""Lookup maintenance: distinct names, new members, stable IDs and resolution.

Lookups are insert-only dimension tables of ``(TYP_ID, TYP_NAME)`` plus audit
columns, stacked in one frame with ``LOOKUP_TBL_NAME``.  Names compare by their
folded key (upper case, trailing spaces removed), so case never creates a new
member but any other character does.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.cleanse import blank_name_key, clean, fold

LOOKUP = "LOOKUP_TBL_NAME"
NAME_KEY = "NAME_KEY"
TYP_ID = "TYP_ID"
TYP_NAME = "TYP_NAME"
MEMBER_COLUMNS = [
    LOOKUP, TYP_ID, TYP_NAME,
    "ETL_CREATE_DATETM", "ETL_CREATE_EMP_LOGIN_NAME", "ETL_UPDATE_DATETM", "ETL_UPDATE_EMP_LOGIN_NAME",
]

# Characters of a name by which new members are dealt into parts that are numbered side by side.
PART_CHARS = 3
# Tasks over which the rows without a name spread when a lookup is not broadcast.
BLANK_PARTS = 64
# Column of new members: the batch date from which a member is known; NULL for older ones.
KNOWN_FROM = "_known_from"


def stack_names(batch: DataFrame, lookups: Sequence, keep: Iterable[str] = ()) -> DataFrame:
    """All seven name columns of every row as ``(LOOKUP_TBL_NAME, NAME, NAME_KEY)``.

    One pass over the batch: the columns are packed into an array of structs
    and inlined, then blank and missing names are dropped.
    """
    keep = list(keep)
    packed = F.array(*[F.struct(F.lit(s.table).alias(LOOKUP), clean(s.source).alias("NAME")) for s in lookups])
    return (
        batch.select(*keep, F.inline(packed))
        .where(F.col("NAME").isNotNull())
        .withColumn(NAME_KEY, fold(F.col("NAME")))
    )


def distinct_members(batch: DataFrame, lookups: Sequence) -> DataFrame:
    """Distinct cleaned names of a batch per lookup, with counts and a spelling.

    Partial aggregation combines names map-side, so a name carried by a large
    share of the rows costs no more than any other.
    """
    return (
        stack_names(batch, lookups)
        .groupBy(LOOKUP, NAME_KEY)
        .agg(
            F.count(F.lit(1)).alias("ROW_COUNT"),
            F.count_distinct("NAME").alias("SPELLINGS"),
            F.min("NAME").alias(TYP_NAME),
        )
    )


def keyed_members(members: DataFrame) -> DataFrame:
    """Members with their folded lookup name and name key."""
    return members.withColumn("_lt", fold(F.col(LOOKUP))).withColumn(NAME_KEY, fold(F.col(TYP_NAME)))


def new_members(names: DataFrame, members: DataFrame) -> DataFrame:
    """Names (``LOOKUP_TBL_NAME, NAME_KEY, TYP_NAME``) no member carries yet."""
    existing = keyed_members(members).where(F.col(NAME_KEY).isNotNull()).select(
        F.col("_lt").alias(LOOKUP), NAME_KEY
    )
    return names.select(LOOKUP, NAME_KEY, TYP_NAME).join(existing, [LOOKUP, NAME_KEY], "left_anti")


def max_ids(members: DataFrame) -> DataFrame:
    """Largest ``TYP_ID`` per folded lookup name."""
    return (
        members.groupBy(fold(F.col(LOOKUP)).alias(LOOKUP))
        .agg(F.max(TYP_ID).alias("_max_id"))
    )


def assign_ids(new: DataFrame, members: DataFrame, first: Sequence[str] = ()) -> DataFrame:
    """Give each new member an ID above its lookup's largest ID (and above 0), in order of ``first`` and name.

    IDs are unused, positive, dense and deterministic.  Names are numbered within
    parts that share their first characters; a part starts where the parts before
    it end, so no lookup is numbered by a single task.
    """
    part = [LOOKUP, *first, "_part"]
    new = new.withColumn("_part", F.substring(NAME_KEY, 1, PART_CHARS))
    sizes = new.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(LOOKUP).orderBy(*first, "_part")
    starts = sizes.select(*part, (F.sum("_n").over(before) - F.col("_n")).alias("_start"))
    return (
        new.withColumn("_rank", F.row_number().over(Window.partitionBy(*part).orderBy(NAME_KEY)))
        .join(starts, part)
        .join(max_ids(members), LOOKUP, "left")
        .withColumn(TYP_ID, (F.greatest(F.coalesce("_max_id", F.lit(0)), F.lit(0)) + F.col("_start") + F.col("_rank")).cast("int"))
        .select(LOOKUP, NAME_KEY, TYP_ID, TYP_NAME, *first)
    )


def audit_columns(run_time: Column, login: Column) -> dict[str, Column]:
    return {
        "ETL_CREATE_DATETM": run_time,
        "ETL_CREATE_EMP_LOGIN_NAME": login,
        "ETL_UPDATE_DATETM": run_time,
        "ETL_UPDATE_EMP_LOGIN_NAME": login,
    }


def merge_insert_only(members: DataFrame, numbered: DataFrame, run_time: Column, login: Column,
                      table: str | None = None) -> DataFrame:
    """Existing members unchanged plus the numbered new ones with run audit values."""
    added = numbered.select(
        (F.lit(table) if table else F.col(LOOKUP)).alias(LOOKUP),
        F.col(TYP_ID),
        F.col(TYP_NAME),
        *[c.alias(n) for n, c in audit_columns(run_time, login).items()],
    )
    return members.select(*MEMBER_COLUMNS).unionByName(added.select(*MEMBER_COLUMNS))


def with_name_key(members: DataFrame) -> DataFrame:
    """Member rows with ``NAME_KEY`` in the reported column order."""
    return members.select(LOOKUP, fold(F.col(TYP_NAME)).alias(NAME_KEY), *MEMBER_COLUMNS[1:])


def lookup_dims(members: DataFrame, lookups: Sequence) -> dict[str, DataFrame]:
    """Per lookup: folded name → ID, failing if two members share a folded name."""
    since = F.min(KNOWN_FROM) if KNOWN_FROM in members.columns else F.lit(None).cast("date")
    keyed = keyed_members(members).where(F.col(NAME_KEY).isNotNull())
    dims = {}
    for spec in lookups:
        grouped = (
            keyed.where(F.col("_lt") == spec.table)
            .groupBy(NAME_KEY)
            .agg(F.count(F.lit(1)).alias("_n"), F.min(TYP_ID).alias("_min"), since.alias("_since"))
        )
        dims[spec.table] = grouped.select(
            F.col(NAME_KEY).alias("_nk"),
            F.when(
                F.col("_n") > 1,
                F.raise_error(F.concat(F.lit(f"Lookup {spec.table} holds several members named '"),
                                       F.col(NAME_KEY), F.lit("'"))),
            ).otherwise(F.col("_min")).cast("int").alias("_id"),
            "_since",
        )
    return dims


def lookup_enrich(df: DataFrame, lookups: Sequence, members: DataFrame, date: str | None = None) -> DataFrame:
    """Add ``_id_<ID column>`` for each lookup by a left join on the folded name.

    A blank or missing name is looked up as ''.  A miss gives a NULL ID and the
    row is kept.  Where ``members`` says from which batch a member is known, rows
    with an earlier ``date`` do not find it.  Spark broadcasts a lookup if its
    measured size allows.  Blank names, often most of a column, would meet in one
    task otherwise, so their rows join spread copies of the blank member.
    """
    out = df
    for i, spec in enumerate(lookups):
        key, spread = f"_k{i}", f"_s{i}"
        name = blank_name_key(spec.source)
        dim = lookup_dims(members, [spec])[spec.table]
        dim = dim.withColumn(spread, F.explode(F.when(F.col("_nk") == "", F.sequence(F.lit(0), F.lit(BLANK_PARTS - 1)))
                                               .otherwise(F.array(F.lit(0)))))
        out = out.withColumns({key: name, spread: F.when(name == "", F.pmod(F.xxhash64(*df.columns[:2]), F.lit(BLANK_PARTS)))
                               .otherwise(0).cast("int")})
        out = out.join(dim.withColumnRenamed("_nk", key), [key, spread], "left")
        known = F.col("_since").isNull() | (F.col("_since") <= F.col(date)) if date else F.lit(True)
        out = out.withColumn(f"_id_{spec.id_column}", F.when(known, F.col("_id"))).drop(key, spread, "_id", "_since")
    return out


def resolve_source_system(bridge: DataFrame, systems: DataFrame, subsystems: DataFrame,
                          name: str, sub_name: str) -> DataFrame:
    """One row with the system and sub-system IDs registered under the names.

    Names compare ignoring case and trailing spaces.  No candidate gives NULL
    IDs; more than one fails the query.
    """
    cands = (
        bridge.select("SRC_SYS_ID", "SUB_SRC_SYS_ID").distinct()
        .join(systems.where(fold(F.col("SRC_SYS_NAME")) == fold(F.lit(name))).select("SRC_SYS_ID"), "SRC_SYS_ID")
        .join(subsystems.where(fold(F.col("SUB_SRC_SYS_NAME")) == fold(F.lit(sub_name))).select("SUB_SRC_SYS_ID"),
              "SUB_SRC_SYS_ID")
    )
    agg = cands.agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("SRC_SYS_ID").alias("_s"),
        F.min("SUB_SRC_SYS_ID").alias("_u"),
    )
    too_many = F.raise_error(F.lit(f"Several registry entries match {name}/{sub_name}"))
    return agg.select(
        F.when(F.col("_n") > 1, too_many).otherwise(F.col("_s")).cast("short").alias("JOB_APP_SRC_SYS_ID"),
        F.when(F.col("_n") > 1, too_many).otherwise(F.col("_u")).cast("short").alias("JOB_APP_SUB_SRC_SYS_ID"),
    )
