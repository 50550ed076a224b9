"""Structured Streaming versions of the append-only jobs.

Each builder takes a streaming DataFrame (from ``spark.readStream``), a target
folder and a checkpoint folder, and returns a started ``StreamingQuery``.
Sinks are written with ``foreachBatch`` keyed by the epoch number, so an epoch
replayed after a restart overwrites its own output instead of adding to it.
"""
