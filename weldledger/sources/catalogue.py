"""The snapshot catalogue: which workbook is current, and how it is labelled.

Every site keeps saving new copies of its register workbook.  The newest file
by modification time is the one reported from; between equal times the file
with the smaller path wins.  The stamp in a file name is only used for the
"last updated" label, never for choosing the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weldledger.functions.times import LABEL_FORMAT, epoch_micros, instant_to_ntz, local_stamp
from weldledger.operators.clean import clean_register
from weldledger.schema import REGISTER_COLUMNS

# Marker of the workbook names that carry a date-time stamp.
STAMP_MARKER = "Merged_Master_Data_EXCEL_"

# The sheet that holds the register.
REGISTER_SHEET = "Master_Data"


def catalogue_from_files(
    spark: SparkSession, folder: str, pattern: str = "*.xlsx", site_depth: int = 1, content: bool = False
) -> DataFrame:
    """A snapshot catalogue from a folder of workbooks: (path, site, modified_at, size_bytes).

    Lists files with the ``binaryFile`` source; their bytes are only read for
    a last column ``content``, if wanted and used.
    ``site`` is the name of the folder ``site_depth`` levels above each file.
    Modification times are returned as zone-less UTC timestamps.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "modificationTime", "length", *(["content"] if content else []))
    )
    parts = F.split(F.col("path"), "/")
    return files.select(
        "path",
        F.element_at(parts, -1 - site_depth).alias("site"),
        instant_to_ntz(F.col("modificationTime")).alias("modified_at"),
        F.col("length").alias("size_bytes"),
        *(["content"] if content else []),
    )


def recency_key() -> Column:
    """Sorts ascending from the newest file; ties go to the smaller path."""
    return F.struct((-epoch_micros(F.col("modified_at"))).alias("age"), F.col("path").alias("path"))


def latest_snapshot(catalogue: DataFrame, by: tuple[str, ...] = ("site",)) -> DataFrame:
    """One row per group: its most recently modified file.

    Returns ``by``, those of ``snapshot_id`` and ``file_id`` that the catalogue
    has, ``path`` and ``modified_at``.  An aggregate (``min_by``) rather than a
    window, so that a group with very many files is still combined map-side in
    parallel.
    """
    names = [c for c in ("snapshot_id", "file_id", "path", "modified_at") if c in catalogue.columns]
    pick = F.min_by(F.struct(*names), recency_key())
    return catalogue.groupBy(*by).agg(pick.alias("_p")).select(*by, *[f"_p.{c}" for c in names])


def snapshot_order(catalogue: DataFrame) -> DataFrame:
    """Each file's position in its site's history.

    Adds ``seq`` (1 for the oldest) and ``previous_snapshot_id``.  Between equal
    modification times the smaller path counts as newer.  The window runs over
    the catalogue, one row per file, never over register rows.
    """
    w = Window.partitionBy("site").orderBy(F.col("modified_at").asc(), F.col("path").desc())
    return catalogue.select(
        "snapshot_id",
        "site",
        "path",
        "modified_at",
        F.row_number().over(w).alias("seq"),
        F.lag("snapshot_id").over(w).alias("previous_snapshot_id"),
    )


def has_register_sheet(sheet_names: Column | None = None) -> Column:
    names = F.col("sheet_names") if sheet_names is None else sheet_names
    return F.coalesce(F.array_contains(names, REGISTER_SHEET), F.lit(False))


def snapshot_label(path: Column | None = None, modified_at: Column | None = None, marker: str = STAMP_MARKER) -> Column:
    """'dd-Mon-yyyy at hh:mm AM' from the stamp in the file name, else from the time.

    The stamp parts are cut without validation: date 2/3/rest, time 2/2.
    """
    path = F.col("path") if path is None else path
    modified_at = F.col("modified_at") if modified_at is None else modified_at
    base = F.substring_index(path, "/", -1)
    parts = F.split(F.replace(base, F.lit(".xlsx"), F.lit("")), "_")
    d, t, a = (F.try_element_at(parts, F.lit(i)) for i in (5, 6, 7))
    from_name = F.concat(
        F.substring(d, 1, 2),
        F.lit("-"),
        F.substring(d, 3, 3),
        F.lit("-"),
        F.substring(d, 6, 1 << 30),
        F.lit(" at "),
        F.substring(t, 1, 2),
        F.lit(":"),
        F.substring(t, 3, 2),
        F.lit(" "),
        a,
    )
    stamped = base.contains(marker) & (F.size(parts) >= 7)
    return F.when(stamped, from_name).otherwise(local_stamp(modified_at, LABEL_FORMAT))


def current_register(
    catalogue: DataFrame,
    joints: DataFrame,
    by: tuple[str, ...] = ("site",),
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """The rows of each site's newest workbook, cleaned, with ``site`` added.

    The newest-file table has one row per site and goes to every task, so that
    register rows of older workbooks are dropped where they are read instead of
    being shuffled.  ``extra`` names further catalogue columns to carry (e.g.
    ``modified_at``).
    """
    latest = latest_snapshot(catalogue, by).select("snapshot_id", *by, *[c for c in extra if c != "path"])
    rows = joints.select(*REGISTER_COLUMNS).join(F.broadcast(latest), "snapshot_id")
    return clean_register(rows).select(*by, *REGISTER_COLUMNS, *[c for c in extra if c != "path"])


def stored_current_register(catalogue: DataFrame, register_table: DataFrame, by: tuple[str, ...] = ("site",)) -> DataFrame:
    """Each site's newest rows from an already cleaned table partitioned by snapshot_id.

    The join is on the partition column, so Spark's dynamic partition pruning
    can leave out the partitions of other snapshots.
    """
    latest = latest_snapshot(catalogue, by).select("snapshot_id")
    return register_table.join(latest, "snapshot_id", "left_semi")


def current_sites(catalogue: DataFrame, by: tuple[str, ...] = ("site",)) -> DataFrame:
    """Every site that has a workbook, one row each."""
    return latest_snapshot(catalogue, by).select(*by)


def register_with_sites(catalogue: DataFrame, joints: DataFrame) -> DataFrame:
    """All register rows with their site, for rows whose snapshot is catalogued."""
    sites = catalogue.select("snapshot_id", "site")
    return joints.join(sites, "snapshot_id")

