"""Session helpers: a sensible local session and the shared working folders.

Library code never invents machine-local scratch space.  Lineage is cut with
``DataFrame.checkpoint()`` into the folder the cluster names in
``spark.checkpoint.dir``; written tables go under the session's warehouse
folder unless ``ticketlens.output.dir`` says otherwise.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "ticketlens.output.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "ticketlens",
                  **conf: str) -> SparkSession:
    """A session configured the way the library expects (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses ``spark.checkpoint.dir`` (or a directory already set on the context);
    only when neither is set does it fall back to a folder under the warehouse.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    target = configured or _join(warehouse_dir(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def output_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for tables and models the jobs write (shared storage on a cluster)."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or _join(warehouse_dir(spark), "ticketlens")
    return _join(root, *parts)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store ``path`` points to."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)
