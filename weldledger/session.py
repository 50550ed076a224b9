"""Session-level helpers: where jobs may write, and code for Python workers."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write tables, logs or exports put them below this folder so that
    every executor sees them and they survive the loss of any one machine.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # A single-machine session: every task sees the local disk, so a
        # fresh scratch folder is a valid shared folder; it is set only
        # because none was configured.
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    return path.rstrip("/")


_made: ContextVar[list[str] | None] = ContextVar("weldledger_made", default=None)


def _fresh_dir(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/weldledger/{name}-{uuid.uuid4().hex[:12]}"


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    path, made = _fresh_dir(spark, name), _made.get()
    if made is not None:
        made.append(path)
    return path


@contextmanager
def made_dirs() -> Iterator[list[str]]:
    """The list of run folders that jobs make inside the ``with`` block."""
    made: list[str] = []
    token = _made.set(made)
    try:
        yield made
    finally:
        _made.reset(token)


def remove_dirs(spark: SparkSession, made: Sequence[str]) -> None:
    """Remove run folders listed by ``made_dirs``, which nothing reads any more."""
    for path in made:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per Spark context.

    Python tasks (workbook decoding and writing) refer to library functions by
    module; the package is zipped into the shared folder and added with
    ``addPyFile`` so every executor can import it.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    from weldledger.sources.xlsx import write_file

    target = f"{_fresh_dir(spark, 'pyfiles')}/weldledger.zip"
    write_file(target, buf.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(key)
