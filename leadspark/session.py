"""Session settings and the shared storage folder for written tables.

Jobs write their tables and checkpoints under the folder that the cluster
names in ``spark.checkpoint.dir``; that folder is shared by all executors.
A session without one (a unit test on a laptop) gets a fresh scratch folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.leadspark.outputDir"


def build_session(app_name: str = "leadspark", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution and the UI off."""
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a scratch one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="leadspark-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def written(df: DataFrame) -> DataFrame:
    """``df`` computed once into the checkpoint folder. Unlike a cached table,
    it is never taken for a later table that is read from the same path."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for a job's written tables: ``spark.leadspark.outputDir`` if
    set, else a ``tables`` folder under the shared checkpoint folder."""
    root = spark.conf.get(OUTPUT_CONF, None)
    if not root:
        root = os.path.join(checkpoint_dir(spark), "tables")
    return os.path.join(root, *parts)


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run's table, so that results of earlier runs, also
    over other inputs, stay readable."""
    return output_dir(spark, name, f"run={uuid.uuid4().hex}")
