"""Jobs on the register workbooks that sites upload, whatever their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weldledger.operators.workbook_progress import progress_by_file
from weldledger.session import run_dir
from weldledger.sources.catalogue import latest_snapshot
from weldledger.sources.tables import job, read_table
from weldledger.sources.workbook_cells import load_workbooks


@job
def load_workbook_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every filled cell of every uploaded register, cleaned, with its header.

    The load also stores a table of all files, with the reason for each that
    was rejected.
    """
    load = load_workbooks(read_table(spark, base_dir, "workbook_files"), run_dir(spark, "workbooks"))
    return load.cells


@job
def site_progress_from_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Welding and radiography progress of every site, from the newest workbook it uploaded.

    Only the newest files are opened.
    """
    files = read_table(spark, base_dir, "workbook_files")
    newest = latest_snapshot(files).select("site", "file_id")
    load = load_workbooks(files.join(newest, ["site", "file_id"]), run_dir(spark, "workbooks"), ("site", "file_id"))
    found = progress_by_file(load.cells, load.files)
    return load.files.select("site", "file_id").join(found, "file_id").select("site", *found.columns)
