"""Session settings and the shared work folder.

Jobs that write snapshots, CSV exports or streaming checkpoints put them under
the folder named by ``spark.checkpoint.dir`` (a shared, cluster-visible path).
The folder is read from the session; nothing here invents one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for naive timestamps, AQE for
# runtime re-planning (broadcast demotion, partition coalescing, skew splits).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "jobsift",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for snapshots and checkpoints.

    It is the folder named by ``spark.checkpoint.dir`` (or the context's
    checkpoint folder).  A session that names none falls back to a folder
    under its warehouse directory, the other location a cluster names for
    written tables.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running writing jobs")
        root = f"{warehouse.rstrip('/')}/_jobsift_work"
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A fresh path under the checkpoint root for one run of a job."""
    tail = "/".join(parts)
    if unique:
        tail = f"{tail}-{uuid.uuid4().hex[:12]}"
    return f"{checkpoint_root(spark)}/jobsift/{tail}"


def cut_lineage(df):
    """Materialise ``df`` into the checkpoint folder (survives executor loss)."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def expose_package(spark: SparkSession) -> None:
    """Let Python workers import this package from where the driver found it.

    Jobs that run Python on executors (``mapInArrow``, pandas functions)
    pickle their functions by reference to this package.  When the package
    is installed on the executors this changes nothing; in local runs it
    adds the package's parent folder to the workers' ``PYTHONPATH``.
    """
    import os
    import jobsift

    parent = os.path.dirname(os.path.dirname(os.path.abspath(jobsift.__file__)))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if parent not in paths:
        env["PYTHONPATH"] = os.pathsep.join(paths + [parent])
