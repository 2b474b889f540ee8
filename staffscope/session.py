"""Spark session settings and the shared working folder.

Jobs that write tables or cut lineage put their files under the folder the
cluster names in ``spark.checkpoint.dir``.  The setting is read from the
session; only a local session without it gets a fresh private folder.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from functools import lru_cache
from pathlib import Path

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts at runtime from the real sizes of shuffled data, and
# splits skewed join partitions.  Constraint propagation is off: the wide
# projections of the model (dozens of derived columns over NULL-filtered
# rows) make its inference grow combinatorially while adding no filter the
# plans need.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "staffscope") -> SparkSession:
    """Session for local runs and tests; on a cluster use the cluster's own settings."""
    builder = SparkSession.builder.master(master).appName(app)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    builder = builder.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


RUNTIME_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.constraintPropagation.enabled": "false",
    # Tasks sort the rows that they read by employee. Small ones do so in memory, however large the table is.
    "spark.sql.files.maxPartitionBytes": str(16 << 20),
    # Python workers and the JVM hold a whole batch each, and a row can carry a long text.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
}


def tune(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs rely on to an existing session."""
    for key, value in RUNTIME_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    # Python workers look for the library where this process found it, unless they have their own copy.
    environment, home = spark.sparkContext.environment, str(Path(__file__).resolve().parent.parent)
    if home not in environment.get("PYTHONPATH", "").split(os.pathsep):
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [environment.get("PYTHONPATH"), home]))


@lru_cache(maxsize=None)
def _private_folder(application: str) -> str:
    return tempfile.mkdtemp(prefix=f"staffscope-{application}-")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir``.  A session on one machine without it
    gets a new private folder, the same one on every call; a cluster session
    without it is a configuration error, because a machine-local folder is
    not visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = _private_folder(spark.sparkContext.applicationId)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"
