"""Session helpers: where jobs keep durable intermediate state.

Jobs that write tables or cut lineage put their files under the shared folder
named by ``spark.checkpoint.dir``. On a cluster that setting must point at
storage every executor can reach (HDFS, S3, ...); the library never invents a
machine-local folder there. In local mode, when the setting is absent, a fresh
folder under the system temp directory is created and registered.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context."""
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at shared storage the whole cluster can reach"
            )
        root = tempfile.mkdtemp(prefix="tickframe-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A folder for one run of a job, unique so concurrent runs never collide."""
    return f"{checkpoint_root(spark)}/tickframe/{name}/{uuid.uuid4().hex}"


def table_dir(spark: SparkSession, name: str) -> str:
    """The fixed place of a table or of a job's results, which every run replaces."""
    return f"{checkpoint_root(spark)}/tickframe/tables/{name}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder and drop its lineage.

    A reliable checkpoint survives the loss of executors; a local checkpoint
    would not.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_rows(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet in the checkpoint folder and read back, for tables that are read several times.

    Each reading takes only the columns that it needs, and a large file is
    shared by several tasks; a checkpoint is read whole, a task for each of its parts.
    """
    path = run_dir(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
