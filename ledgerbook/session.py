"""Spark session helpers.

``local_session`` builds the session used by the command line and the tests.
``scratch_dir`` picks the folder where jobs write staged tables and marts: the
shared ``spark.checkpoint.dir`` named by the cluster, or a fresh local folder when
the session has none (local runs and tests only).
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Folders made for local sessions that name none, by application.
_LOCAL_ROOTS: dict[str, str] = {}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "ledgerbook") -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on, no UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("LEDGERBOOK_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that the session names in ``spark.checkpoint.dir``.

    A local session without one gets a new local folder, the same for all its jobs.
    A cluster's executors don't share a local folder, so there a missing setting is
    an error.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or _LOCAL_ROOTS.get(context.applicationId)
    if not root:
        if not re.match(r"local(\[|$)", context.master):
            raise ValueError(f"{CHECKPOINT_CONF} must name a folder that all executors share; "
                             "set it when the session is built")
        root = _LOCAL_ROOTS[context.applicationId] = tempfile.mkdtemp(prefix="ledgerbook-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"
