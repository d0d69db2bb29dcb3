"""Where jobs put intermediate and output folders.

Jobs that write (landing, exports, streaming checkpoints) and model inputs
that are cut from their lineage need a folder every executor can reach.  The
cluster names it in ``spark.checkpoint.dir``; it is read from the session and
never replaced.  Only a local-mode session without that setting gets a fresh
folder of its own, as in tests on one machine.
"""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set on the context too."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="gridmetry-checkpoints-")
        log.warning("spark.checkpoint.dir is unset; using %s for this local session", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return os.path.join(root, "gridmetry", f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used for small derived tables (one row per day) that several later jobs
    read, so lost executors never force a recomputation from raw readings.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _hadoop_path(spark: SparkSession, path: str):
    """``path`` and its file system, whatever the URI scheme."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def remove_made_folder(spark: SparkSession, path: str) -> None:
    """Delete an intermediate folder; only for one that the caller has just made."""
    hadoop_path, fs = _hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
