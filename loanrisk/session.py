"""Session helpers: shared working folders and the settings the jobs rely on."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def _checkpoint_base(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            base = None
    if not base:
        base = sc.getCheckpointDir()
    return base or None


def _shared_base(spark: SparkSession) -> str:
    """The cluster's shared folder.

    Written tables and checkpoints must live where every executor can read
    them, so the base is `spark.checkpoint.dir`.  Only a local-mode session
    without that setting gets a private temporary base of its own.
    """
    base = _checkpoint_base(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="loanrisk-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the cluster's shared folder."""
    return f"{_shared_base(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def lasting_dir(spark: SparkSession, name: str, source: str = "") -> str:
    """The same folder in every call and session, for what outlives a job; each source of data has its own."""
    digest = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{_shared_base(spark)}/{name}-of-{digest}" if source else f"{_shared_base(spark)}/{name}"
