"""Declarative conform step: rename, clean and type raw text columns.

A ``ColumnSpec`` names a target column, its raw source column and the rule that
types it.  ``conform`` turns a list of specs into one ``select`` of native
expressions, so the whole step is a single projection inside whole-stage code
generation.  Strict rules fail the Spark job with a message naming the column and
the offending text; ``strict_violations`` lists the same offences as rows instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions import cleanse as C

TEXT, DATE, NUMBER = "text", "date", "number"


@dataclass(frozen=True)
class ColumnSpec:
    """How one target column is derived.

    ``rule`` is one of ``bounded`` (``arg`` = length), ``fixed_char`` (``arg`` =
    length), ``date``, ``yes_no``, ``strict_int`` (``arg`` = Spark type),
    ``strict_decimal``, ``money``, ``employee_id``, ``lookup`` (``arg`` = lookup
    table; the ID comes from ``lookup_enrich``) and ``constant`` (``arg`` = name
    of a run constant, ``dtype`` its Spark type).
    """

    target: str
    source: str | None
    rule: str
    arg: object = None
    dtype: str | None = None

    @property
    def strict(self) -> bool:
        return self.rule in ("date", "strict_int", "strict_decimal")

    @property
    def kind(self) -> str:
        """Sentinel family used by change detection."""
        if self.rule in ("bounded", "fixed_char", "employee_id"):
            return TEXT
        if self.rule == "date":
            return DATE
        return NUMBER

    @property
    def rule_name(self) -> str:
        """Name of the strict rule as reported to users."""
        if self.rule == "date":
            return "date"
        if self.rule == "strict_int":
            return str(self.arg)
        return "decimal"


def lookup_id_column(spec: ColumnSpec) -> str:
    """Column in which ``lookup_enrich`` leaves the ID for a lookup spec."""
    return f"_id_{spec.target}"


def value_from_clean(spec: ColumnSpec, v: Column) -> Column:
    """Converted value of a spec from its cleaned source text (NULL if rejected)."""
    if spec.rule == "bounded":
        return F.substring(v, 1, int(spec.arg))
    if spec.rule == "fixed_char":
        return F.rpad(v, int(spec.arg), " ")
    if spec.rule == "yes_no":
        return C.flag_from_clean(v)
    if spec.rule == "money":
        return C.money_from_clean(v)
    if spec.rule == "employee_id":
        return C.employee_from_clean(v)
    if spec.rule == "date":
        return C.date_from_clean(v)
    if spec.rule == "strict_int":
        return C.integer_from_clean(v, str(spec.arg))
    if spec.rule == "strict_decimal":
        return C.decimal_from_clean(v)
    raise ValueError(f"rule {spec.rule!r} has no text source")


def _c(source: str) -> str:
    return f"_c_{source}"


def _m(source: str) -> str:
    return f"_m_{source}"


def _v(target: str) -> str:
    return f"_v_{target}"


def _cleaned(df: DataFrame, specs: list[ColumnSpec], keep: list[str]) -> DataFrame:
    """Stage 1: every source column cleaned once, money also of its sign and commas."""
    sources = list(dict.fromkeys(s.source for s in specs if s.source and s.rule not in ("lookup", "constant", "money")))
    money = list(dict.fromkeys(s.source for s in specs if s.rule == "money"))
    lookups = [lookup_id_column(s) for s in specs if s.rule == "lookup"]
    return df.select(*keep, *lookups, *[C.clean(src).alias(_c(src)) for src in sources],
                     *[C.money_text(C.clean(src)).alias(_m(src)) for src in money])


def _converted(df: DataFrame, specs: list[ColumnSpec], keep: list[str], constants) -> DataFrame:
    """Stage 2: every target converted once from its cleaned source."""
    out = []
    for s in specs:
        if s.rule == "lookup":
            e = F.col(lookup_id_column(s))
        elif s.rule == "constant":
            e = F.lit((constants or {}).get(str(s.arg)))
        elif s.rule == "money":
            e = C.money_from_text(F.col(_m(s.source)))
        else:
            e = value_from_clean(s, F.col(_c(s.source)))
        if s.dtype:
            e = e.cast(s.dtype)
        out.append(e.alias(_v(s.target)))
    strict_sources = list(dict.fromkeys(s.source for s in specs if s.strict))
    return df.select(*keep, *[_c(src) for src in strict_sources], *out)


def conform(
    df: DataFrame,
    specs: Iterable[ColumnSpec],
    constants: Mapping[str, object] | None = None,
    keep: Iterable[str] = (),
    enforce: bool = True,
) -> DataFrame:
    """``keep`` columns followed by every spec target, typed.

    Three projections: clean each source once, convert each target once, then
    fail on rejected strict values.  Because converted values are referenced
    twice in the last step, Catalyst keeps the steps apart instead of inlining
    the conversions, so each regular expression runs once per value.
    """
    specs, keep = list(specs), list(keep)
    staged = _converted(_cleaned(df, specs, keep), specs, keep, constants)
    final = []
    for s in specs:
        v = F.col(_v(s.target))
        if s.strict and enforce:
            c = F.col(_c(s.source))
            msg = F.concat(F.lit(f"Conversion failed for {s.source} -> {s.target} ({s.rule_name}): '"), c, F.lit("'"))
            v = F.when(c.isNotNull() & v.isNull(), F.raise_error(msg)).otherwise(v)
        final.append(v.alias(s.target))
    return staged.select(*keep, *final)


def with_violation(df: DataFrame, specs: Iterable[ColumnSpec], name: str = "_bad") -> DataFrame:
    """All columns plus ``name``: the first strict violation of the row as text, or NULL."""
    strict = [s for s in specs if s.strict]
    keep = df.columns
    cleaned = df.select(*keep, *[C.clean(s.source).alias(_c(s.source)) for s in {s.source: s for s in strict}.values()])
    conv = cleaned.select(*keep, *[_c(s.source) for s in {s.source: s for s in strict}.values()],
                          *[value_from_clean(s, F.col(_c(s.source))).alias(_v(s.target)) for s in strict])
    msg = F.coalesce(*[
        F.when(F.col(_c(s.source)).isNotNull() & F.col(_v(s.target)).isNull(),
               F.concat(F.lit(f"{s.source} ({s.rule_name}): '"), F.col(_c(s.source)), F.lit("'")))
        for s in strict
    ])
    return conv.select(*keep, msg.alias(name))


def strict_violations(df: DataFrame, specs: Iterable[ColumnSpec], keep: Iterable[str]) -> DataFrame:
    """One row per row and strict column whose non-blank text breaks its rule.

    The strict columns are first unpivoted into ``(COLUMN_NAME, RAW_VALUE,
    RULE)`` rows; one small expression then dispatches on ``RULE``.  The table is
    read once and nothing is shuffled.
    """
    strict = [s for s in specs if s.strict]
    packed = F.array(*[
        F.struct(F.lit(s.source).alias("COLUMN_NAME"), F.col(s.source).alias("RAW_VALUE"),
                 F.lit(s.rule_name).alias("RULE"))
        for s in strict
    ])
    keep = list(keep)
    rules = {}
    for s in strict:
        rules.setdefault(s.rule_name, s)
    unpivoted = df.select(*keep, F.inline(packed)).withColumn("_c", C.clean(F.col("RAW_VALUE")))
    bad = None
    for name, s in rules.items():
        check = value_from_clean(s, F.col("_c")).isNull()
        bad = F.when(F.col("RULE") == name, check) if bad is None else bad.when(F.col("RULE") == name, check)
    return unpivoted.where(F.col("_c").isNotNull() & bad).drop("_c")


# DataFrame-level forms of the column rules, for callers that clean columns in place.
def trim_blank_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """``cols`` trimmed of spaces, blanks as NULL."""
    return df.withColumns({c: C.clean(c) for c in cols})


def bounded_string(df: DataFrame, lengths: Mapping[str, int]) -> DataFrame:
    """Cleaned ``cols`` cut to their lengths."""
    return df.withColumns({c: C.bounded(c, n) for c, n in lengths.items()})


def fixed_char_columns(df: DataFrame, cols: Iterable[str], length: int) -> DataFrame:
    """Cleaned ``cols`` cut or padded to exactly ``length``."""
    return df.withColumns({c: C.fixed_char(c, length) for c in cols})


def null_defaults(df: DataFrame, kinds: Mapping[str, str]) -> DataFrame:
    """NULLs of ``cols`` replaced by the sentinel of their kind ('text', 'date', 'number')."""
    return df.withColumns({c: C.null_default(c, k) for c, k in kinds.items()})


def fold_keys(df: DataFrame, cols: Iterable[str], suffix: str = "_KEY") -> DataFrame:
    """Case-insensitive comparison keys ``<col><suffix>`` for ``cols``."""
    return df.withColumns({f"{c}{suffix}": C.fold(c) for c in cols})


def non_blank_filter(df: DataFrame, col: str) -> DataFrame:
    """Rows whose cleaned ``col`` is not NULL."""
    return df.where(C.clean(col).isNotNull())
