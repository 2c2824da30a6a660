"""An append-only, epoch-partitioned table whose current state is the newest row per key.

Each micro-batch writes its changed rows to ``epoch=<id>`` with a partition
overwrite, which makes a retried batch idempotent. Readers take, per key, the row
of the highest epoch; rows may carry a ``deleted`` flag that retracts the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    (df.withColumn("epoch", F.lit(int(epoch_id)).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("epoch").parquet(path))


def write_partitions(df: DataFrame, path: str, epoch_id: int | None, by: list[str]) -> None:
    """Like :func:`write_epoch`, partitioned by ``by`` and the epoch, so readers can prune by key.

    Without ``epoch_id``, the rows bring their own epochs.
    """
    rows = df if epoch_id is None else df.withColumn("epoch", F.lit(int(epoch_id)).cast("long"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by, "epoch").parquet(path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (filesystem call, no Spark job)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(p, True).close()


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def read_folders(spark: SparkSession, path: str, column: str, days: list) -> DataFrame | None:
    """The log rows of the given days of its first partition column: just their folders are listed and read."""
    folders = [f for f in (f"{path}/{column}={day.isoformat()}" for day in days) if exists(spark, f)]
    return spark.read.option("basePath", path).parquet(*folders) if folders else None


def read_current(spark: SparkSession, path: str, key: list[str], schema=None, before: int | None = None,
                 where=None) -> DataFrame:
    """The newest row of every key (dropping keys whose newest row is a retraction).

    With ``before``, only epochs below it count: the state a batch of that number starts
    from. ``where`` restricts the log first (a partition filter prunes whole folders).
    """
    if not exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(path)
    if before is not None:
        log = log.filter(F.col("epoch") < before)
    if where is not None:
        log = log.filter(where)
    cols = [c for c in log.columns if c not in key and c != "epoch"]
    newest = log.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col("epoch")).alias("r"))
    out = newest.select(*key, *[F.col(f"r.{c}").alias(c) for c in cols])
    if "deleted" in cols:
        out = out.filter(~F.col("deleted")).drop("deleted")
    return out


def read_groups_current(spark: SparkSession, path: str, group: list[str], schema=None) -> DataFrame:
    """Rows of the newest epoch of each group: a batch that rewrites a group replaces all its rows."""
    if not exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(path)
    newest = log.groupBy(*group).agg(F.max("epoch").alias("newest"))
    out = log.join(newest, group).filter(F.col("epoch") == F.col("newest")).drop("newest", "epoch")
    if "deleted" in out.columns:
        out = out.filter(~F.col("deleted")).drop("deleted")
    return out
