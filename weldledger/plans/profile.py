"""Jobs that profile the register's columns and find repeated or empty entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weldledger.operators import quality
from weldledger.operators.clean import clean_register_text
from weldledger.operators.facets import facet_value_counts as value_counts
from weldledger.plans.register import cleaned_joints
from weldledger.schema import REGISTER_COLUMNS, TEXT_COLUMNS
from weldledger.sources.tables import job, read_table
from weldledger.plans import sql_parts as _q


@job
def register_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per snapshot and column: null, blank and placeholder cells and distinct values."""
    return quality.quality_profile(read_table(spark, base_dir, "weld_joints"))


@job
def approx_facet_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct values per snapshot and column, to pick useful filters."""
    return quality.approx_cardinality(cleaned_joints(spark, base_dir))


@job
def empty_columns_per_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns empty throughout each snapshot, which displays and exports hide."""
    return quality.empty_columns(cleaned_joints(spark, base_dir))


@job
def facet_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per distinct offered value of every column of every snapshot."""
    return value_counts(cleaned_joints(spark, base_dir))


@job
def duplicate_joint_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joint numbers entered more than once on the same line of a snapshot."""
    rows = clean_register_text(read_table(spark, base_dir, "weld_joints").select(*REGISTER_COLUMNS))
    return quality.duplicate_joints(rows)


# ----------------------------------------------------------- reference SQL



def _unpivot(source: str, keys: str = "snapshot_id") -> str:
    return " UNION ALL ".join(f"SELECT {keys}, '{c}' AS column_name, {c} AS value FROM {source}" for c in TEXT_COLUMNS)


REGISTER_QUALITY_PROFILE_SQL = f"""WITH c AS ({_unpivot(f"({_q.cleaned_text_select()})")})
SELECT snapshot_id, column_name, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
  count(*) FILTER (WHERE value = '') AS blanks, count(*) FILTER (WHERE value IN ('NONE', 'N/A', '-')) AS placeholders,
  count(DISTINCT value) FILTER (WHERE value <> '') AS distinct_values
FROM c GROUP BY snapshot_id, column_name"""

EMPTY_COLUMNS_PER_SNAPSHOT_SQL = f"""WITH {_q.cleaned_register_ctes()}, c AS ({_unpivot('reg')})
SELECT snapshot_id, column_name FROM c GROUP BY snapshot_id, column_name
HAVING bool_and(value IS NULL OR value IN ('', 'None', 'none', 'NAN', 'nan'))"""

FACET_VALUE_COUNTS_SQL = f"""WITH {_q.cleaned_register_ctes()},
c AS ({_unpivot("(SELECT snapshot_id, " + ", ".join(f"coalesce({_q.strip(c)}, 'nan') AS {c}" for c in TEXT_COLUMNS) + " FROM reg)")})
SELECT snapshot_id, column_name, value, count(*) AS rows FROM c WHERE value <> '' GROUP BY ALL"""

DUPLICATE_JOINT_ROWS_SQL = f"""WITH c AS ({_q.cleaned_text_select()})
SELECT snapshot_id, line_no, joint_no, count(*) AS rows,
  count(DISTINCT ({", ".join(TEXT_COLUMNS)})) AS distinct_rows
FROM c WHERE line_no IS NOT NULL AND line_no <> '' AND joint_no IS NOT NULL AND joint_no <> ''
GROUP BY snapshot_id, line_no, joint_no HAVING count(*) >= 2"""
