"""Spark session construction and the shared checkpoint folder."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC calendar days, adaptive execution with
# skew handling and partition coalescing, and Arrow for pandas exchange.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "tradeledger",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the package's defaults applied.

    On a cluster, pass ``master=None`` and let spark-submit choose; size
    ``shuffle_partitions`` so that one partition of the largest shuffle
    (note lines keyed by note or product) stays around 128 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Checkpoint folders of local sessions that name none, by application.
_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The cluster names this folder; every executor can read it, so it is used
    to cut lineage in iterative jobs and to hold the state of streams. Only a
    local session without the setting gets a fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder shared by all executors"
            )
        # The setting cannot be changed once the session runs.
        app = spark.sparkContext.applicationId
        if app not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="tradeledger-ckpt-")
        root = _LOCAL_ROOTS[app]
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique path under the checkpoint folder for one run's files."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers before a pandas UDF runs.

    The package is zipped once per application and added with ``addPyFile``,
    which hands it to every executor, so workers import the same code as the
    driver wherever they start.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="tradeledger-pkg-")
    archive = shutil.make_archive(
        os.path.join(staging, "tradeledger"), "zip",
        root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir),
    )
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, store it under the checkpoint folder, read it back.

    Used by iterative jobs after every round: the result has a one-step
    lineage, survives the loss of executors (it lives in the shared folder),
    and carries real file sizes for adaptive join planning.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    df.write.parquet(path)
    # Naming the schema saves the job that would read it from the files.
    return spark.read.schema(df.schema).parquet(path)
