"""Session-level helpers: the shared work folder, caching and code for Python workers."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that need scratch tables, checkpoints or default output locations put
    them below this folder, so every executor can read what another wrote.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        jsc_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jsc_dir.isDefined():
            value = jsc_dir.get()
    if not value and spark.sparkContext.master.startswith("local"):
        # one machine: a fresh temporary folder is shared by the driver and its executor threads
        import tempfile

        value = tempfile.mkdtemp(prefix="ledgerscope-local-")
        spark.conf.set("spark.checkpoint.dir", value)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/ledgerscope/{job}/{uuid.uuid4().hex}"


@contextmanager
def scratch_dir(spark: SparkSession, job: str) -> Iterator[str]:
    """A new folder under the shared folder that is deleted when the block ends."""
    folder = new_work_dir(spark, job)
    try:
        yield folder
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def persist(df: DataFrame) -> DataFrame:
    """Cache a DataFrame that several actions reuse (memory, spilling to disk)."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries that are built and run in this block delete their shuffle files when they end.

    Otherwise those files stay until the driver collects garbage, which can be long after.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams that start anew in this block keep their state in RocksDB, on executors' disks.

    Otherwise all state is held in the executors' heap. A stream that resumes stays with what it began with.
    Expired state goes with the next data, not in a batch of its own that would read all state again.
    """
    settings = {
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def ship_code(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of every executor.

    Steps that run Python on executors (forest growing and scoring, reply
    handling) call this once per application: the package is zipped in memory,
    written to the shared folder and distributed with ``addPyFile``, as
    ``--py-files`` would.
    """
    sc = spark.sparkContext
    if getattr(sc, "_ledgerscope_shipped", False):
        return
    import io
    import os
    import zipfile

    pkg = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg):
            for name in files:
                if name.endswith((".py", ".sql", ".txt")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("ledgerscope", os.path.relpath(full, pkg)))
    target = f"{new_work_dir(spark, 'code')}/ledgerscope.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, False)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    sc._ledgerscope_shipped = True
