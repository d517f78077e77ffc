"""Spark session settings the jobs rely on, and the shared output folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app: str = "portmeter", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with UTC time, AQE and skew-join handling on, and the UI off.

    On a cluster, pass ``spark.checkpoint.dir`` (a shared folder) in ``conf``;
    jobs write their outputs and stream checkpoints below it.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf or {})
    for k, v in settings.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``.

    Job outputs (ledgers, state versions, stream checkpoints) live below it so
    that every executor can read them and they survive the loss of any node.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; set it to a shared folder (for example on HDFS or object storage)"
            )
        # A single-machine session has no shared storage to name; use a fresh private folder.
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="portmeter-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")
