"""Loading register workbooks into one cleaned table as they arrive.

The stream carries catalogue entries of new workbooks.  Each micro-batch
checks every new workbook for the register sheet, records the ones without
it as rejected, cleans the rows of the others once and writes them into a
table partitioned by snapshot, replacing exactly the partitions of that batch
(dynamic partition overwrite).  A batch replayed after a restart therefore
rewrites its own partitions instead of adding rows, and a partition is only
visible once its write has committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from weldledger.operators.clean import clean_register
from weldledger.schema import REGISTER_COLUMNS, REGISTER_SCHEMA
from weldledger.sources.catalogue import has_register_sheet
from weldledger.sources.logs import epoch_batch_id


def loaded_snapshots(spark: SparkSession, table: str) -> DataFrame:
    """Snapshot ids whose rows are already in the table."""
    try:
        return spark.read.schema("snapshot_id bigint").parquet(f"{table}/_loaded")
    except AnalysisException:
        return spark.createDataFrame([], "snapshot_id bigint")


def load_snapshots(snapshots: DataFrame, joints: DataFrame, table: str, batch: str) -> None:
    """Validate and load one batch of catalogue entries into the table at ``table``.

    Snapshots already recorded as loaded are skipped; a snapshot is recorded
    only after its partition has been written, so a stop in between makes the
    next run rewrite that partition rather than skip or duplicate it.
    """
    spark = snapshots.sparkSession
    try:
        spark.read.parquet(f"{table}/_loaded/batch={batch}")
        return  # written last, so a replayed batch has nothing left to do
    except AnalysisException:
        pass
    done = loaded_snapshots(spark, table)
    snaps = snapshots.select("snapshot_id", "site", "path", "modified_at", "sheet_names").join(
        done, "snapshot_id", "left_anti"
    )
    snaps.filter(~has_register_sheet()).select(
        "snapshot_id", "site", "path", F.lit("no Master_Data sheet").alias("reason")
    ).write.mode("overwrite").parquet(f"{table}/_rejected/batch={batch}")
    accepted = snaps.filter(has_register_sheet()).select("snapshot_id", "site")
    # The scan can skip what lies outside the batch's range of workbooks.
    low, high = accepted.agg(F.min("snapshot_id"), F.max("snapshot_id")).first()
    joints = joints.where(F.col("snapshot_id").between(low, high))
    rows = clean_register(joints.select(*REGISTER_COLUMNS).join(accepted, "snapshot_id"))
    (
        rows.select("site", *REGISTER_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_id")
        .parquet(f"{table}/register")
    )
    accepted.select("snapshot_id").write.mode("overwrite").parquet(f"{table}/_loaded/batch={batch}")


def start_snapshot_ingest(
    catalogue: DataFrame, joints: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Stream catalogue entries into the cleaned register table; one load per epoch."""

    def write(batch: DataFrame, epoch: int) -> None:
        load_snapshots(batch, joints, table, epoch_batch_id(epoch, checkpoint))

    writer = catalogue.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_register_table(spark: SparkSession, table: str) -> DataFrame:
    """The loaded rows, in register column order; empty before the first load."""
    try:
        return spark.read.schema(REGISTER_SCHEMA).parquet(f"{table}/register").select("site", *REGISTER_COLUMNS)
    except AnalysisException:
        return spark.createDataFrame([], REGISTER_SCHEMA)
