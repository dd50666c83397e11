"""Session helpers: a local session for tools and tests, and the shared scratch folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def local_session(app_name: str = "incidentlens", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with adaptive execution on and the web UI off.

    On a cluster, build the session with your own launcher instead; nothing in the library
    depends on these settings beyond ``spark.checkpoint.dir`` (see :func:`scratch_root`).
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, written reports and stream checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Only a session in local mode
    (a laptop or a test) may lack it: a fresh local folder is then created and registered as its
    checkpoint folder. On a cluster, executors would each write to a disk of their own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    try:
        context = spark.sparkContext
    except Exception:
        # A remote (Spark Connect) session has no local context to register a folder with.
        context = None
    configured = context.getCheckpointDir() if context is not None else None
    if not configured:
        master = context.master if context is not None else "a remote session"
        if not re.match(r"local(\[|$)", master):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all executors share ({master} has none)")
        configured = tempfile.mkdtemp(prefix="incidentlens-")
        if context is not None:
            context.setCheckpointDir(configured)
            configured = context.getCheckpointDir()
    return configured.rstrip("/")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the shared scratch folder that no earlier run has used."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; any other trouble with the path is raised."""
    try:
        spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True
