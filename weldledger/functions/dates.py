"""Loose parsing of typed weld dates into day-month-year text.

Registers mix layouts such as ``2024-04-03 00:00:00``, ``03-04-2024``,
``25/04/2024``, ``5-Jan-2024``, ``20240403`` and ``04/03/24``.  Only the text
before the first space is read.  Two numbers followed by a year are read
month first unless the first number exceeds 12.  Two-digit years mean 20yy.
A readable date becomes ``dd-MM-yyyy``; anything else is kept as typed, so the
rule is not idempotent and must be applied once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cleaned cells that mean "no date".
EMPTY_DATE_TOKENS: tuple[str, ...] = ("", "NAN", "NAT", "NONE")

# English month names, upper-case, as abbreviations and in full.
MONTH_ABBREVIATIONS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")
MONTH_NAMES = (
    "JANUARY",
    "FEBRUARY",
    "MARCH",
    "APRIL",
    "MAY",
    "JUNE",
    "JULY",
    "AUGUST",
    "SEPTEMBER",
    "OCTOBER",
    "NOVEMBER",
    "DECEMBER",
)

_YMD = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
_COMPACT = r"^[0-9]{8}$"
_DAY_NAME_YEAR = r"^[0-9]{1,2}-[A-Z]+-([0-9]{2}|[0-9]{4})$"
_NUM_NUM_YEAR = r"^[0-9]{1,2}-[0-9]{1,2}-([0-9]{2}|[0-9]{4})$"
_DMY_OUTPUT = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"


def is_empty_date(cleaned: Column) -> Column:
    return cleaned.isNull() | cleaned.isin(*EMPTY_DATE_TOKENS)


def date_token(cleaned: Column) -> Column:
    """The text before the first space."""
    return F.substring_index(cleaned, " ", 1)


def _year(part: Column) -> Column:
    y = part.try_cast("int")
    return F.when(F.length(part) == 2, y + 2000).otherwise(y)


def _days_in_month(y: Column, m: Column) -> Column:
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    return (
        F.when(m == 2, F.when(leap, 29).otherwise(28))
        .when(m.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )


def is_valid_ymd(y: Column, m: Column, d: Column) -> Column:
    """True for a real calendar date; never null."""
    ok = y.between(1, 9999) & m.between(1, 12) & (d >= 1) & (d <= _days_in_month(y, m))
    return F.coalesce(ok, F.lit(False))


# Layout codes of a date token.
_UNREADABLE, _YMD_CODE, _COMPACT_CODE, _NAMED_CODE, _NUMERIC_CODE = 0, 1, 2, 3, 4


def _layout(t: Column) -> Column:
    return (
        F.when(t.rlike(_YMD), _YMD_CODE)
        .when(t.rlike(_COMPACT), _COMPACT_CODE)
        .when(t.rlike(_DAY_NAME_YEAR), _NAMED_CODE)
        .when(t.rlike(_NUM_NUM_YEAR), _NUMERIC_CODE)
        .otherwise(_UNREADABLE)
    )


def _ymd(t: Column, layout: Column, parts: Column) -> Column:
    """struct(y, m, d) from a '-'-separated token of a known layout."""
    p0, p1, p2 = (F.try_element_at(parts, F.lit(i)) for i in (1, 2, 3))
    # MAY is both a short and a full name.
    by_name = F.greatest(
        *(F.array_position(F.array(*[F.lit(x) for x in names]), p1) for names in (MONTH_ABBREVIATIONS, MONTH_NAMES))
    )
    a = p0.try_cast("int")
    b = p1.try_cast("int")
    y = (
        F.when(layout == _YMD_CODE, a)
        .when(layout == _COMPACT_CODE, F.substring(t, 1, 4).try_cast("int"))
        .when(layout >= _NAMED_CODE, _year(p2))
    )
    m = (
        F.when(layout == _YMD_CODE, b)
        .when(layout == _COMPACT_CODE, F.substring(t, 5, 2).try_cast("int"))
        .when(layout == _NAMED_CODE, F.when(by_name > 0, by_name.cast("int")))
        .when(layout == _NUMERIC_CODE, F.when(a > 12, b).otherwise(a))
    )
    d = (
        F.when(layout == _YMD_CODE, p2.try_cast("int"))
        .when(layout == _COMPACT_CODE, F.substring(t, 7, 2).try_cast("int"))
        .when(layout == _NAMED_CODE, a)
        .when(layout == _NUMERIC_CODE, F.when(a > 12, a).otherwise(b))
    )
    return F.struct(y.alias("y"), m.alias("m"), d.alias("d"))


def with_date_reading(df: DataFrame, column: str, prefix: str = "_date") -> DataFrame:
    """Add ``<prefix>_token`` and ``<prefix>_ymd`` (struct y, m, d) for a cleaned date column.

    Staged projections so that the token and its parts are computed once per
    row; a single nested expression would repeat them inside every branch.
    """
    tok, t, parts, layout, ymd = (f"{prefix}_{x}" for x in ("token", "t", "parts", "layout", "ymd"))
    c = F.col("`" + column + "`")
    out = df.withColumn(tok, F.when(~is_empty_date(c), date_token(c)))
    out = out.withColumn(t, F.translate(F.col(tok), "/.", "--"))
    out = out.withColumn(parts, F.split(F.col(t), "-")).withColumn(layout, _layout(F.col(t)))
    out = out.withColumn(ymd, _ymd(F.col(t), F.col(layout), F.col(parts)))
    return out.drop(t, parts, layout)


def reading_is_valid(ymd: Column) -> Column:
    return is_valid_ymd(ymd["y"], ymd["m"], ymd["d"])


def normalize_dates(df: DataFrame, columns: tuple[str, ...] = ("weld_date",)) -> DataFrame:
    """Rewrite cleaned date columns of ``df`` as dd-MM-yyyy text, in place."""
    for column in columns:
        staged = with_date_reading(df, column, "_nd")
        ymd = F.col("_nd_ymd")
        formatted = F.format_string("%02d-%02d-%04d", ymd["d"], ymd["m"], ymd["y"])
        value = (
            F.when(F.col("_nd_token").isNull(), F.lit(""))
            .when(reading_is_valid(ymd), formatted)
            .otherwise(F.col("_nd_token"))
        )
        df = staged.withColumn(column, value).drop("_nd_token", "_nd_ymd")
    return df


def normalize_date(cleaned: Column) -> Column:
    """Single-expression form of the rule, for small inputs and literals."""
    token = date_token(cleaned)
    t = F.translate(token, "/.", "--")
    layout = _layout(t)
    ymd = _ymd(t, layout, F.split(t, "-"))
    formatted = F.format_string("%02d-%02d-%04d", ymd["d"], ymd["m"], ymd["y"])
    return (
        F.when(is_empty_date(cleaned), F.lit(""))
        .when(reading_is_valid(ymd), formatted)
        .otherwise(token)
    )




def dmy_to_date(normalized: Column) -> Column:
    """DateType of normalized dd-MM-yyyy text when it is a valid date, else null."""
    d = F.substring(normalized, 1, 2).try_cast("int")
    m = F.substring(normalized, 4, 2).try_cast("int")
    y = F.substring(normalized, 7, 4).try_cast("int")
    shaped = F.coalesce(normalized.rlike(_DMY_OUTPUT), F.lit(False))
    return F.when(shaped & is_valid_ymd(y, m, d), F.make_date(y, m, d))


def month_of_dmy(normalized: Column) -> Column:
    """'yyyy-MM' of normalized dd-MM-yyyy text when it is a valid date, else null."""
    return F.date_format(dmy_to_date(normalized), "yyyy-MM")
