"""Session settings every job relies on.

All event times are UTC instants.  Spark renders and truncates ``timestamp``
values in the session time zone, so each job pins the session to UTC before
it builds a plan; the plan then gives the same rows whatever zone the caller
had configured.

Jobs that write layer tables put them under a shared folder.  On a cluster
that is the folder named by ``spark.checkpoint.dir`` (the same folder
``DataFrame.checkpoint`` uses), so a lost executor never takes a table with
it.  Only a local session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master or ""
    return master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the folder already set on the
    SparkContext).  A local session without one gets a new temporary folder,
    which is also registered as its checkpoint folder.  A cluster session
    without one is a configuration error: a machine-local folder would not
    survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach (for example an object-store path)"
        )
    folder = tempfile.mkdtemp(prefix="meteoframe-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def scratch_root(spark: SparkSession, purpose: str) -> str:
    """A new folder for the tables of one run, under the checkpoint folder.

    Every call returns a folder that did not exist before, so a job never
    overwrites the output of another run.
    """
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    root = checkpoint_dir(spark)
    name = f"{purpose}-{stamp}-{uuid.uuid4().hex[:8]}"
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "meteoframe", name) if "://" not in root else f"{root}/meteoframe/{name}"


def run_instant() -> datetime:
    """One processing instant for a whole run (all stages stamp the same value)."""
    return datetime.now(timezone.utc).replace(tzinfo=timezone.utc)
