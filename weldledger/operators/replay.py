"""Re-running logged filter chains against the workbook they were made on.

Identical chains on the same workbook are evaluated once.  A chain of one pair
is answered by the number of rows that hold it; for longer ones, rows that hold
the same used pairs are counted together first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weldledger.operators.chains import chain_of, number_pairs, stored, survivors
from weldledger.schema import TEXT_COLUMNS
from weldledger.session import run_dir


def replay_filters(events: DataFrame, rows: DataFrame) -> DataFrame:
    """(event_id, snapshot_id, matched_rows) for every event, over cleaned rows."""
    folder = run_dir(events.sparkSession, "replay")
    events = events.select("event_id", "snapshot_id", chain_of(F.col("filters")).alias("chain"))
    chains = events.where(F.size("chain") > 0).select("snapshot_id", "chain").distinct()
    chains = stored(chains.withColumn("chain_no", F.monotonically_increasing_id()), f"{folder}/chains")
    numbered = rows.select("snapshot_id", *TEXT_COLUMNS).withColumn("row", F.monotonically_increasing_id())
    used, held = number_pairs(chains, numbered, folder)

    lists = held.groupBy("row").agg(F.sort_array(F.collect_list("pair")).alias("held"))
    lists = lists.groupBy("held").agg(F.count("*").alias("rows"))
    longer = survivors(used.where(F.size("pairs") > 1), lists).groupBy("chain_no").agg(F.sum("rows").alias("matched"))
    matched = used.where(F.size("pairs") == 1).select("chain_no", F.col("n").alias("matched")).unionByName(longer)
    matched = chains.join(matched.hint("merge"), "chain_no").select("snapshot_id", "chain", "matched")

    every = rows.groupBy("snapshot_id").agg(F.count("*").alias("all"))
    out = events.join(matched.hint("merge"), ["snapshot_id", "chain"], "left").join(every, "snapshot_id", "left")
    left = F.coalesce(F.when(F.size("chain") == 0, F.col("all")).otherwise(F.col("matched")), F.lit(0))
    return out.select("event_id", "snapshot_id", left.cast("bigint").alias("matched_rows"))
