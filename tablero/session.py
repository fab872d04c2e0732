"""Session helpers: a tuned local session for tests and scripts, and the
shared folder that jobs use to cut lineage and keep streaming state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: UTC so timestamp_ntz casts are stable,
# AQE for runtime coalescing and skew splitting, Arrow for the few Python paths.
# On a cluster, also raise spark.sql.shuffle.partitions (AQE coalesces the
# small ones) so each shuffle partition stays a few hundred MB at most.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (distinct users per month) can grow large: keep it in
    # RocksDB off the JVM heap, checkpointed as changelogs.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "tablero",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (it has to be visible to every executor and
    survive executor loss), or a checkpoint folder must have been registered
    with ``SparkContext.setCheckpointDir``.  Only a local-mode session without
    either gets a temporary folder, made once per application."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = _LOCAL_ROOTS.get(sc.applicationId)
        if root is None:
            root = tempfile.mkdtemp(prefix="tablero-ckpt-")
            _LOCAL_ROOTS[sc.applicationId] = root
            sc.setCheckpointDir(root)
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder path under the checkpoint root for one job run."""
    return "/".join([checkpoint_root(spark), *parts, uuid.uuid4().hex])


# Layout version of the stores and checkpoints kept under stable paths; a
# change of layout gets fresh folders instead of reading incompatible state.
STORE_LAYOUT = "v3"


def stable_path(spark: SparkSession, *parts: str) -> str:
    """A deterministic path under the checkpoint root (state that must be
    found again after a restart, such as a streaming checkpoint)."""
    return "/".join([checkpoint_root(spark), STORE_LAYOUT, *parts])


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local paths can be used with ``os``."""
    return path[len("file:"):] if path.startswith("file:") else path


def ensure_dir(path: str) -> None:
    if "://" not in path:
        os.makedirs(local_path(path), exist_ok=True)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop) file system."""
    fs, hpath = _fs_path(spark, path)
    return fs.exists(hpath)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty if it is missing)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def make_dir(spark: SparkSession, path: str) -> None:
    """Make a folder on its (Hadoop) file system."""
    fs, hpath = _fs_path(spark, path)
    fs.mkdirs(hpath)
