"""Where jobs keep the tables, checkpoints and models they write.

Jobs never use a machine-local temporary folder: on a cluster every executor
must see the same files. The shared root is the folder the cluster names in
``spark.checkpoint.dir``. When that is unset (a laptop session) the session's
warehouse folder is used and also installed as the checkpoint folder, so
``DataFrame.checkpoint()`` works the same way in both settings.

Each job run takes a fresh sub-folder, so runs never overwrite each other
and nothing has to be deleted to start again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def shared_root(spark: SparkSession) -> str:
    """The cluster-visible folder jobs write under, without a trailing slash."""
    root = _configured_checkpoint_dir(spark)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_tablecraft"
        spark.sparkContext.setCheckpointDir(root + "/_checkpoints")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a source table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
