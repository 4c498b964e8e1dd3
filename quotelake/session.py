"""Session settings the jobs rely on, and the shared folder where jobs keep their working data."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Pins the session time zone to UTC; every timestamp in the lake is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When it is unset on a local master (tests, a laptop), a fresh temporary folder is set as the
    checkpoint folder. On a cluster an unset folder is an error: a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("Set spark.checkpoint.dir to a folder shared by the whole cluster")
    local = tempfile.mkdtemp(prefix="quotelake-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def work_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job's lake or scratch data."""
    return f"{checkpoint_root(spark)}/quotelake/{label}-{uuid.uuid4().hex[:12]}"
