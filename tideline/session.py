"""Session construction and the shared folder for checkpoints and outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution with skew
# handling, and Arrow for the few pandas-backed operators.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}

#: While an intermediate table is written: shuffle files go right after, and
#: Python workers get rows, such as long texts, in batches of limited size.
WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}

#: Parquet writers look at sizes after every 100 rows only, and readers take a
#: whole row group at a time. Rows of some MB, such as a block of documents,
#: would fill an executor's memory that way.
ROW_GROUPS = {"parquet.page.size.row.check.min": "1", "parquet.block.size": str(32 << 20)}


def build_session(app_name: str = "tideline", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be shared storage that survives the loss of an
    executor, so it is read from the session. Only a local-mode session
    without the setting gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="tideline-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/tideline/{purpose}-{uuid.uuid4().hex[:12]}"


def open_storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI on shared storage, and the path in it,
    for tasks that write files of their own."""
    # "file:/x" is a path to Spark, but not a URI elsewhere.
    return fs.FileSystem.from_uri(path if "://" in path else path.removeprefix("file:"))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package's functions usable in the Python workers.

    Its functions and classes are serialized by value (code included), so
    executors and the Python processes that drive stateful stream
    processors run them without importing the package or receiving files.
    """
    from pyspark import cloudpickle

    import tideline

    if spark.sparkContext.applicationId in _SHIPPED:
        return
    cloudpickle.register_pickle_by_value(tideline)
    _SHIPPED.add(spark.sparkContext.applicationId)


def materialize(df: DataFrame, compression: str = "snappy", key: str | None = None) -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared checkpoint
    folder and read it back, cutting the lineage. For intermediate results
    that several later steps read: they are computed once, survive the loss
    of an executor (unlike a cache), and are read column-pruned. The shuffle
    files behind the table go as soon as it is written. ``compression`` is the
    Parquet codec; ``zstd`` takes less disk for a little more time. Rows of a
    large table that is joined by ``key`` again and again are stored in buckets
    of it, so that joins move only the other side."""
    spark, path = df.sparkSession, new_work_dir(df.sparkSession, "stage")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"spark_catalog.default.tideline_{uuid.uuid4().hex}"
    before = {name: spark.conf.get(name, None) for name in WRITE_CONF}
    for name, value in WRITE_CONF.items():
        spark.conf.set(name, value)
    try:
        if key:
            df.repartition(buckets, key).write.options(**ROW_GROUPS, compression=compression) \
                .bucketBy(buckets, key).saveAsTable(table, format="parquet", path=path)
        else:
            df.write.options(**ROW_GROUPS).parquet(path, compression=compression)
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    if not key:
        return spark.read.parquet(path)
    # Only a catalog knows of buckets. The files stay when the entry goes.
    stored = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return stored
