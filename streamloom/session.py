"""Session settings and the shared working folder.

Jobs that stream, checkpoint or stage tables need a folder every executor can
reach. On a cluster that is the folder named by ``spark.checkpoint.dir``; it is
read from the session and never invented there. Only a local-mode session with
no such setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}

# Settings every plan relies on: UTC wall clock for date and hour semantics,
# adaptive execution for runtime join and partition choices.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # events of a busy key are merged into sessions before they are shuffled
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def build_session(master: str = "local[*]", app_name: str = "streamloom", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    defaults = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}
    for key, value in {**SESSION_DEFAULTS, **defaults, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the plans rely on to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, staged topics and job tables.

    Uses ``spark.checkpoint.dir`` when the session names one. A local-mode
    session without it gets one fresh folder per application.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="streamloom-")
        sc.setCheckpointDir(root + "/rdd")
        _LOCAL_ROOTS[app] = root
    return _LOCAL_ROOTS[app]


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared root for one run of one job."""
    return f"{work_root(spark)}/streamloom/{job}-{uuid.uuid4().hex[:12]}"
