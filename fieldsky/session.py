"""Spark session setup, and helpers that truncate lineage using a shared scratch directory."""

import os
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SETTINGS = {
    "spark.ui.enabled": "false",
    # Delete checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every Column costs more than planning the wide projections.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The data is skewed toward a few stations, so skew join optimization is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    app_name: str = "fieldsky", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session tuned for these jobs. The tuning does not affect results."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Python workers cache it, and any derived state, across tasks.

    Also adds this package to the workers' ``PYTHONPATH``, so that a checkout runs locally without being installed.
    """
    environment = spark.sparkContext.environment
    python_paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[1]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(
        dict.fromkeys(filter(None, python_paths))
    )
    return spark.sparkContext.broadcast(model)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in ``spark.checkpoint.dir``.

    Falls back to the context's current checkpoint directory, then, in local mode only, to a temporary directory.
    """
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="fieldsky-")
    if checkpoint_dir is None or urlparse(shared_dir).path not in checkpoint_dir:
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so that the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def written_out(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` by writing to Parquet and reading it back.

    Use this instead of :func:`checkpoint` in loops that join their own results. A checkpoint retains its plan's
    size estimate and joins multiply estimates, so after a dozen iterations the optimizer would spend hours on
    big-integer arithmetic.
    """
    path = new_scratch_path(rows.sparkSession, "pass")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
