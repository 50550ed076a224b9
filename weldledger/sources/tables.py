"""Access to the stored register tables by name, under a base folder."""

from __future__ import annotations

import functools
from collections.abc import Callable
from contextvars import ContextVar
from typing import TypeVar, cast

from pyspark.sql import DataFrame, SparkSession

REGISTER_TABLES = ("snapshots", "weld_joints", "search_events", "feedback_events")

_reads: ContextVar[dict | None] = ContextVar("weldledger_reads", default=None)

Job = TypeVar("Job", bound=Callable[..., DataFrame])


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; within one job, each table is read once."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    reads = _reads.get()
    key = (id(spark), path)
    if reads is not None and key in reads:
        return reads[key]
    df = spark.read.parquet(path)
    if reads is not None:
        reads[key] = df
    return df


def job(fn: Job) -> Job:
    """Mark a named job: while it builds its plan, every table is listed and read once."""

    @functools.wraps(fn)
    def wrapper(*args, **kwargs):
        if _reads.get() is not None:
            return fn(*args, **kwargs)
        token = _reads.set({})
        try:
            return fn(*args, **kwargs)
        finally:
            _reads.reset(token)

    return cast(Job, wrapper)
