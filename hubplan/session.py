"""Session helpers shared by jobs and tests."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app: str = "hubplan") -> SparkSession:
    """A local session with AQE on and the web UI off (tests, benchmarks)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The folder for checkpoints and intermediate tables, which every executor must be able to reach.

    It is the one the session already uses, else the one that ``spark.checkpoint.dir`` names. A local
    session without either gets a fresh temporary folder; on a cluster that would lose data, so there
    a missing setting is an error.
    """
    context = spark.sparkContext
    used = context._jsc.sc().getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root is None and used.isDefined():
        return used.get()
    if root is None:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="hubplan-ckpt-")
    if not used.isDefined():
        context.setCheckpointDir(root)
    return root


def reliable(df):
    """Materialise a DataFrame to the shared checkpoint folder and cut its lineage.

    Unlike a local checkpoint, the data survives the loss of the executor that made it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint root for one run's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df, sent_whole: int | None = None):
    """Write a DataFrame to a new folder under the checkpoint root and read it back.

    For loops: a checkpointed result keeps the size that its plan was estimated at, and over many
    rounds of joins such estimates grow into numbers that take planning minutes to multiply. A read
    table has the size of its files, so small sides of later joins are broadcast as well. Packed ids
    and repeated names take far more memory than their files, though. Tables with more than
    ``sent_whole`` bytes of files are therefore marked for joins by shuffle.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "round")
    df.write.parquet(path)
    found = spark.read.schema(df.schema).parquet(path)
    if sent_whole is None:
        return found
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    size = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(folder).getLength()
    return found.hint("merge") if size > sent_whole else found


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (as ``--py-files`` would).

    Grouped Arrow steps send their functions by module reference, so workers must
    import hubplan. The package's sources are zipped on the driver once per
    application and distributed by Spark with the job.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    zip_path = os.path.join(tempfile.mkdtemp(prefix="hubplan-pyfiles-"), "hubplan.zip")
    with zipfile.ZipFile(zip_path, "w") as z:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(zip_path)
    _SHIPPED.add(sc.applicationId)


__all__ = ["local_session", "checkpoint_root", "reliable", "stored", "scratch_path", "ship_package"]
