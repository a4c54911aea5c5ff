"""Session settings and the shared work folder.

Jobs that write (decoded blocks, ledger rows, stream checkpoints) put their
output under one work root. On a cluster that is ``spark.checkpoint.dir``,
which names shared storage; the session's setting is always preferred.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Pin UTC (block times are UTC) and turn on adaptive execution."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the Spark context's checkpoint directory, then to the SQL
    warehouse location, which is where Spark itself keeps managed tables.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the work root for one run of a job."""
    return f"{work_root(spark)}/chainloom/{label}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared work folder.

    The Spark context's own checkpoint directory wins; otherwise
    ``spark.checkpoint.dir`` from the session; otherwise a folder under the
    SQL warehouse location.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    target = f"{work_root(spark)}/chainloom/checkpoints"
    sc.setCheckpointDir(target)
    return target


@contextmanager
def released_shuffles(spark: SparkSession) -> Iterator[None]:
    """Inside, an action's shuffle files are removed when it ends.

    Otherwise they stay until the driver happens to collect its garbage, so
    a job of many steps can fill the disks with files that nobody reads
    again. For steps that write or checkpoint what they make.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
