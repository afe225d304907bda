"""Session helpers: reliable checkpoints and UTC time handling."""

from __future__ import annotations

import tempfile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def use_utc(spark: SparkSession) -> None:
    """Read and write wall-clock times as UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, taking it from ``spark.checkpoint.dir``.

    A cluster must name a shared folder there. Only a local-mode session with
    no setting gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="starload-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def save(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder as compressed Parquet and read it back; rows keep no order.

    This takes a fraction of the disk of :func:`materialize`, and later joins know how small the rows are.
    """
    path = work_dir(df.sparkSession, "saved")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A few rows as a DataFrame. They are handed over as an Arrow table, so that no task has to start Python to read them."""
    names = StructType.fromDDL(schema).names
    columns = zip(*rows) if rows else [()] * len(names)
    return spark.createDataFrame(pa.table({name: pa.array(values) for name, values in zip(names, columns)}), schema)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's outputs, under the shared checkpoint folder."""
    import uuid

    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/starload-work/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)
