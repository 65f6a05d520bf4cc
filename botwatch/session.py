"""Session settings and shared work folders.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir``. Only a local session without that
setting gets a fresh temporary folder, so tests run without configuration.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

HEAP_STATE, ROCKSDB_STATE = (f"org.apache.spark.sql.execution.streaming.state.{name}StateStoreProvider" for name in ("HDFSBacked", "RocksDB"))


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the decoders and time functions rely on.

    * UTC session time zone: hours and minutes are truncated in UTC.
    * Duplicate JSON keys are allowed in VARIANT parsing, the last one wins.
    * Stream state is kept in RocksDB unless the session names another store;
      keyed detectors need it, and it holds more than fits in memory.
    """
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", HEAP_STATE) == HEAP_STATE:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get("spark.sql.variant.allowDuplicateKeys", "false") != "true":
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Reads ``spark.checkpoint.dir`` or the SparkContext checkpoint folder. A
    local session with neither gets a new temporary folder; any other session
    must name one, since executors on other hosts cannot see a local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="botwatch-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A folder for one run of a job, unique under the checkpoint root."""
    root = checkpoint_root(spark)
    folder = f"{root}/botwatch/{name}/{uuid.uuid4().hex}"
    if "://" not in folder or folder.startswith("file:"):
        os.makedirs(folder.removeprefix("file:"), exist_ok=True)
    return folder


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under a new run folder and read it back.

    Used where one costly input feeds several branches that shuffle on
    different keys: the input is computed once, lineage is cut at a table in
    the shared folder, and each branch reads only the columns it needs.
    """
    spark = df.sparkSession
    folder = new_run_folder(spark, name)
    df.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)
