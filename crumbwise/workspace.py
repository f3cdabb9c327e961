"""Where jobs write their tables, archives and stream checkpoints.

Output goes under a shared folder every executor can reach. The session
names it: ``spark.crumbwise.output.dir`` if set, else the cluster's
``spark.checkpoint.dir``. Only a local session without either gets a private
temporary folder; on a cluster a missing setting is an error, never a
machine-local path.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.crumbwise.output.dir"
# Version of the layout of job folders and stream state; a change of layout
# starts from fresh folders instead of resuming state written differently.
LAYOUT_VERSION = "layout-6"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session (set only for local sessions)."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir (or spark.crumbwise.output.dir) to a shared folder")
        root = tempfile.mkdtemp(prefix="crumbwise-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable output folder of ``job`` run over the input folder ``source``.

    The same job over the same input always writes to the same place, so a
    rerun overwrites its earlier output instead of adding to it.
    """
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/crumbwise/{LAYOUT_VERSION}/{job}/{digest}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job``."""
    return f"{shared_root(spark)}/crumbwise/{LAYOUT_VERSION}/{job}/run-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of executors, unlike a local
    one, so later stages never recompute the plan above it.
    """
    shared_root(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(
            df.sparkSession.conf.get("spark.checkpoint.dir"))
    return df.checkpoint(eager=True)
