"""Which sheet columns play which role, judged from the original header text.

The tests are deliberately loose, as users type headers freely: ``Media``
passes as a diameter and ``Updated By`` as a date.  Everything is evaluated
with array functions on each snapshot's header list, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weldledger.functions.text import strip_ws
from weldledger.schema import TEXT_COLUMNS

# Trimmed upper-case headers that name the old serial-number column.
SERIAL_HEADERS = ("SL. NO.", "SL NO.", "SL NO", "SR NO", "SR. NO.", "SL.NO", "SL. NO", "SL.NO.")

# Trimmed upper-case headers that name the XR-number column exactly.
XR_HEADERS = ("RT NO", "RT NO.")


def _roles() -> list[tuple[str, bool, Callable[[Column, Column], Column]]]:
    """(role, first match only, test on (H, T)); H upper-cased, T also trimmed."""
    return [
        ("date", False, lambda h, t: h.contains("DATE")),
        ("old_serial", False, lambda h, t: t.isin(*SERIAL_HEADERS)),
        ("diameter", True, lambda h, t: h.contains("DIA")),
        ("weld_report", True, lambda h, t: h.contains("F&W REPORT")),
        ("xr_number", True, lambda h, t: t.isin(*XR_HEADERS) | t.startswith("XR NO")),
        ("r1_report", True, lambda h, t: h.contains("R1") & h.contains("REPORT")),
        ("r1_result", True, lambda h, t: h.contains("R1") & h.contains("RESULT")),
        ("r2_result", True, lambda h, t: h.contains("R2") & h.contains("RESULT")),
        ("r3_result", True, lambda h, t: h.contains("R3") & h.contains("RESULT")),
    ]


ROLE_NAMES: tuple[str, ...] = tuple(r for r, _, _ in _roles())


def _matcher(test: Callable[[Column, Column], Column]) -> Callable[[Column], Column]:
    return lambda s: F.coalesce(test(s["H"], s["T"]), F.lit(False))


def _as_match(role: str, names: Column) -> Callable[[Column], Column]:
    return lambda s: F.struct(
        F.lit(role).alias("role"),
        s["position"].alias("position"),
        s["header"].alias("header"),
        F.try_element_at(names, s["position"] + 1).alias("column"),
    )


def role_matches(headers: Column) -> Column:
    """array<struct<role, position, header, column>>: every match, or one null match per role."""
    indexed = F.transform(
        headers,
        lambda h, i: F.struct(
            i.alias("position"),
            h.alias("header"),
            F.upper(h).alias("H"),
            F.upper(strip_ws(h)).alias("T"),
        ),
    )
    names = F.array(*[F.lit(c) for c in TEXT_COLUMNS])
    out = []
    for role, first_only, test in _roles():
        hits = F.filter(indexed, _matcher(test))
        if first_only:
            hits = F.slice(hits, 1, 1)
        rows = F.transform(hits, _as_match(role, names))
        missing = F.array(
            F.struct(
                F.lit(role).alias("role"),
                F.lit(None).cast("int").alias("position"),
                F.lit(None).cast("string").alias("header"),
                F.lit(None).cast("string").alias("column"),
            )
        )
        out.append(F.when(F.size(rows) > 0, rows).otherwise(missing))
    return F.concat(*out)


def resolve_column_roles(catalogue: DataFrame) -> DataFrame:
    """(snapshot_id, role, position, header, column) for every snapshot."""
    return catalogue.select("snapshot_id", F.explode(role_matches(F.col("headers"))).alias("r")).select(
        "snapshot_id", "r.role", "r.position", "r.header", "r.column"
    )


def has_role(headers: Column, role: str) -> Column:
    """True when the snapshot's headers have a match for ``role``."""
    return F.exists(role_matches(headers), lambda r: (r["role"] == role) & r["position"].isNotNull())
