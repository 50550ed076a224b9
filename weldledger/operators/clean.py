"""Cleaning of register text and dates, done once on load."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from pyspark.sql import functions as F

from weldledger.functions.dates import normalize_dates
from weldledger.functions.text import BLANKED_SENTINELS, strip_ws
from weldledger.schema import TEXT_COLUMNS, col


def normalize_text(df: DataFrame, columns: Iterable[str] = TEXT_COLUMNS) -> DataFrame:
    """Strip Unicode white space from both ends and upper-case; null stays null."""
    wanted = set(columns)
    return df.select(*[F.upper(strip_ws(col(c))).alias(c) if c in wanted else col(c) for c in df.columns])


def blank_sentinels(df: DataFrame, columns: Iterable[str] = TEXT_COLUMNS) -> DataFrame:
    """Turn cells that are exactly NAN or NAT into ''; nothing else is touched."""
    wanted = set(columns)
    return df.select(
        *[
            F.when(col(c).isin(*BLANKED_SENTINELS), F.lit("")).otherwise(col(c)).alias(c) if c in wanted else col(c)
            for c in df.columns
        ]
    )


def clean_register_text(df: DataFrame, columns: Iterable[str] = TEXT_COLUMNS) -> DataFrame:
    """Trim, upper-case and blank NAN / NAT in every given text column.

    Two projections: the trimmed upper-case text is computed once per cell
    and then tested, instead of being recomputed inside the CASE branches.
    Null stays null; no other token (NONE, N/A, '-') is touched.
    """
    columns = list(columns)
    return blank_sentinels(normalize_text(df, columns), columns)


def normalize_weld_dates(df: DataFrame, columns: Iterable[str] = ("weld_date",)) -> DataFrame:
    """Rewrite cleaned date columns as dd-MM-yyyy text (apply exactly once)."""
    return normalize_dates(df, tuple(c for c in columns if c in df.columns))


def drop_serial_columns(df: DataFrame, extra: Iterable[str] = ("sl_no",)) -> DataFrame:
    """Remove old serial-number columns, recognised by their header text.

    A column goes when its trimmed upper-case name is one of the serial
    headers (``SL. NO.``, ``SR NO`` ...) or is listed in ``extra``.
    """
    from weldledger.operators.roles import SERIAL_HEADERS

    drop = {c for c in df.columns if c.strip().upper() in SERIAL_HEADERS or c in set(extra)}
    return df.select(*[col(c) for c in df.columns if c not in drop])


def clean_register(df: DataFrame) -> DataFrame:
    """The cleaned form every report reads: text cleaned, then dates normalized."""
    return normalize_weld_dates(clean_register_text(df, [c for c in TEXT_COLUMNS if c in df.columns]))
