"""Session helpers: where jobs keep the tables and checkpoints they create."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Folders chosen for sessions that name no checkpoint folder, by application id.
_local_roots: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from ``spark.checkpoint.dir``, or else from the folder the application
    gave ``SparkContext.setCheckpointDir``.  Only when a session on one machine has
    neither is a folder of our own created and set as its checkpoint folder.  On a
    cluster that is an error: each machine would write to a disk of its own.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    app = spark.sparkContext.applicationId
    given = spark.sparkContext.getCheckpointDir()
    if given and given != _local_roots.get(app):
        # Spark adds a per-application sub-folder to the given folder; use its parent.
        return given.rstrip("/").rsplit("/", 1)[0]
    if app not in _local_roots:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all machines of the cluster share")
        _local_roots[app] = tempfile.mkdtemp(prefix="stratum-checkpoints-")
        spark.sparkContext.setCheckpointDir(_local_roots[app])
    return _local_roots[app]


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/stratum/{purpose}-{uuid.uuid4().hex[:12]}"
