"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job applies to its session.
JOB_CONF = {
    # Adaptive execution: coalesce small shuffle partitions, split skewed ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Joins on (path, sheet_idx) reuse the grid's hash partitioning by path
    # instead of shuffling the grid again on both keys.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the job settings and make sure checkpoints have a folder."""
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)
    checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs, from the session.

    A cluster names it in ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        d = tempfile.mkdtemp(prefix="quillgrid-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return sc.getCheckpointDir() or d


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of a job, under the shared folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base.rstrip("/"), "quillgrid-out", f"{job}-{uuid.uuid4().hex[:12]}")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at a path of any file system that Spark reads."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


# Tables that materialize wrote in this process, by the DataFrame that reads them.
_written: dict[int, tuple[DataFrame, str]] = {}


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once into a Parquet table under the shared folder and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the data a
    single time (an unpersisted checkpoint computes it twice), and readers get
    column pruning on the written files.  `discard` removes the table again.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark).rstrip("/"), "quillgrid-tables", uuid.uuid4().hex)
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _written[id(table)] = (table, path)
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables that materialize wrote, once nothing reads them any more."""
    for table in tables:
        _, path = _written.pop(id(table))
        sc = table.sparkSession.sparkContext
        where = sc._jvm.org.apache.hadoop.fs.Path(path)
        where.getFileSystem(sc._jsc.hadoopConfiguration()).delete(where, True)
