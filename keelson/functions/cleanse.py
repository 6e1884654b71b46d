"""Column cleansing rules as native Spark expressions.

Every function maps a ``Column`` to a ``Column`` so that rules compose inside a
single ``select`` and stay inside whole-stage code generation; nothing here runs
Python per row.  Strict conversions return a ``Strict`` pair: the converted value
and a flag that is true where non-blank text could not be converted, so callers
can either fail the batch (``enforce``) or report the offending values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinels that stand in for NULL when deciding whether a value changed.
NULL_TEXT = ""
NULL_DATE = "1900-01-01"
NULL_NUMBER = 0

# Accepted date layouts: ISO date with an optional time, fraction and offset,
# month/day/year with one- or two-digit month and day, and compact yyyyMMdd.
ISO_DATE_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?\z"
)
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
COMPACT_DATE_PATTERN = r"^[0-9]{8}\z"

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Strict amounts: optional sign, at most 15 integer digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]{1,15}(\.[0-9]+)?\z"
# Lenient money after the currency sign and commas are removed.
MONEY_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# One currency sign at the start or right after a leading minus.
CURRENCY_SIGN_PATTERN = r"^(-?)[$€£¥]"
# Largest magnitude of the money type the allowances were specified in.
MONEY_LIMIT = "922337203685477.5807"

# Words accepted by yes/no flags, compared after upper-casing.
YES_WORDS = ("YES", "TRUE")
NO_WORDS = ("NO", "FALSE")

# Digits in trailing parentheses, as in "Some Name (123456)".
EMPLOYEE_ID_IN_PARENS = r"\(([0-9]+)\)\z"
EMPLOYEE_ID_DIGITS = r"^[0-9]+\z"

AMOUNT_TYPE = "decimal(19,4)"


@dataclass(frozen=True)
class Strict:
    """A strictly converted value and the flag marking text it rejected."""

    value: Column
    bad: Column


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: str | Column) -> Column:
    """Trim U+0020 spaces at both ends; a blank result becomes NULL.

    ``trim`` removes only the space character, so tabs and non-breaking
    spaces are kept as data.
    """
    return F.nullif(F.trim(col(c)), F.lit(""))


def bounded(c: str | Column, length: int) -> Column:
    """Cleaned text cut to at most ``length`` code points."""
    return F.substring(clean(c), 1, length)


def fixed_char(c: str | Column, length: int) -> Column:
    """Cleaned text cut or right-padded with spaces to exactly ``length``."""
    return F.rpad(clean(c), length, " ")


def fold(c: str | Column) -> Column:
    """Case-insensitive comparison key: upper-cased, trailing spaces removed."""
    return F.upper(F.rtrim(col(c)))


def name_key(c: str | Column) -> Column:
    """Folded key of a cleaned name; NULL for blank or missing names."""
    return fold(clean(c))


def blank_name_key(c: str | Column) -> Column:
    """Folded key where a blank or missing name is looked up as ''."""
    return fold(F.coalesce(clean(c), F.lit("")))


def flag_from_clean(v: Column) -> Column:
    """Yes/no flag of an already cleaned value."""
    up = F.upper(v)
    return (
        F.when(up.isin(*YES_WORDS), F.lit(1))
        .when(up.isin(*NO_WORDS), F.lit(0))
        .cast("short")
    )


def date_from_clean(v: Column) -> Column:
    """Date of an already cleaned value in an accepted layout, else NULL."""
    return (
        F.when(v.rlike(ISO_DATE_PATTERN), F.try_to_date(F.substring(v, 1, 10), "yyyy-MM-dd"))
        .when(v.rlike(US_DATE_PATTERN), F.try_to_date(v, "M/d/yyyy"))
        .when(v.rlike(COMPACT_DATE_PATTERN), F.try_to_date(v, "yyyyMMdd"))
    )


def integer_from_clean(v: Column, type_name: str) -> Column:
    """Integer of type ``type_name`` from cleaned signed-digit text, else NULL."""
    return F.when(v.rlike(INTEGER_PATTERN), v.try_cast(type_name))


def decimal_from_clean(v: Column) -> Column:
    """Four-place decimal from cleaned plain decimal text, else NULL."""
    return F.when(v.rlike(DECIMAL_PATTERN), v.try_cast(AMOUNT_TYPE))


def money_text(v: Column) -> Column:
    """Cleaned text without its currency sign and commas."""
    return F.replace(F.regexp_replace(v, CURRENCY_SIGN_PATTERN, "$1"), F.lit(","), F.lit(""))


def money_from_text(m: Column) -> Column:
    """Money amount from the text that ``money_text`` leaves, else NULL."""
    wide = F.when(m.rlike(MONEY_PATTERN), m.try_cast("decimal(38,4)"))
    limit = F.lit(MONEY_LIMIT).cast("decimal(38,4)")
    return F.when(F.abs(wide) <= limit, wide).cast(AMOUNT_TYPE)


def money_from_clean(v: Column) -> Column:
    """Money amount from cleaned text; currency sign and commas accepted."""
    return money_from_text(money_text(v))


def employee_from_clean(v: Column) -> Column:
    """Employee ID of a cleaned person field, else NULL."""
    in_parens = F.regexp_extract(v, EMPLOYEE_ID_IN_PARENS, 1)
    return F.when(in_parens != "", in_parens).when(v.rlike(EMPLOYEE_ID_DIGITS), v)


def yes_no_flag(c: str | Column) -> Column:
    """'Yes'/'True' give 1, 'No'/'False' give 0, anything else NULL."""
    return flag_from_clean(clean(c))


def strict_date(c: str | Column) -> Strict:
    """Dates in the accepted layouts; time of day dropped without zone shifts."""
    v = clean(c)
    value = date_from_clean(v)
    return Strict(value, v.isNotNull() & value.isNull())


def strict_integer(c: str | Column, type_name: str) -> Strict:
    """Signed integer text within the range of ``type_name``."""
    v = clean(c)
    value = integer_from_clean(v, type_name)
    return Strict(value, v.isNotNull() & value.isNull())


def strict_decimal(c: str | Column) -> Strict:
    """Plain decimal text rounded to 4 places, halves away from zero."""
    v = clean(c)
    value = decimal_from_clean(v)
    return Strict(value, v.isNotNull() & value.isNull())


def lenient_money(c: str | Column) -> Column:
    """Money text with an optional currency sign and thousands commas.

    Anything else, and values beyond the money range, become NULL.
    """
    return money_from_clean(clean(c))


def employee_id(c: str | Column) -> Column:
    """Digits in trailing parentheses, or the whole value if it is all digits."""
    return employee_from_clean(clean(c))


def null_default(c: str | Column, kind: str) -> Column:
    """Replace NULL by the sentinel of its kind: 'text', 'date' or 'number'."""
    if kind == "text":
        return F.coalesce(col(c), F.lit(NULL_TEXT))
    if kind == "date":
        return F.coalesce(col(c), F.lit(NULL_DATE).cast("date"))
    return F.coalesce(col(c), F.lit(NULL_NUMBER))


def folded(c: str | Column, kind: str) -> Column:
    """The value that change detection compares: NULL as its sentinel, text without case and trailing spaces."""
    value = null_default(c, kind)
    return fold(value) if kind == "text" else value


def row_fingerprint(cols: list[str]) -> Column:
    """SHA-256 of the values of ``cols``; equal rows (NULLs included) share it.

    Grouping by the fingerprint instead of every column shuffles 32 bytes per
    row rather than the row itself.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}), 256)


def enforce(strict: Strict, message: Column) -> Column:
    """The converted value, or a task failure carrying ``message`` on bad text."""
    return F.when(strict.bad, F.raise_error(message)).otherwise(strict.value)
