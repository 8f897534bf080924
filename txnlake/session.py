"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_ROOT_NAME = "txnlake"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Transaction times, arrival times and every date or hour derived from them
    are stated in UTC, so the parse, ``hour`` and ``to_date`` must not depend
    on where the driver runs.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_CHANGELOG_CONF = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def prepare_streaming(spark: SparkSession) -> SparkSession:
    """UTC, and the RocksDB state store unless the session already chose one.

    Streaming de-duplication keeps every id it has seen; RocksDB keeps that
    state on local disk instead of on the JVM heap, and with changelog
    checkpointing each micro-batch uploads only its changes. A checkpoint
    records its provider, so restarts keep theirs.
    """
    prepare_session(spark)
    if spark.conf.get(_STATE_STORE_CONF, None) is None:
        spark.conf.set(_STATE_STORE_CONF, _ROCKSDB_PROVIDER)
        if spark.conf.get(_CHANGELOG_CONF, None) is None:
            spark.conf.set(_CHANGELOG_CONF, "true")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables, checkpoints and models.

    It is the cluster's ``spark.checkpoint.dir``. When that is unset and the
    session runs in local mode, a fresh folder is made and installed as the
    checkpoint folder; on a cluster an unset folder is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for tables and checkpoints")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="txnlake-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, under the shared root, for one job run."""
    return f"{shared_root(spark)}/{_ROOT_NAME}/{job}-{uuid.uuid4().hex[:12]}"


def stable_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared root whose name depends only on ``parts``."""
    return "/".join([shared_root(spark), _ROOT_NAME, *parts])
