"""A local Spark session configured the way the jobs expect (for trying the library)."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A ``local[cores]`` session with adaptive execution, UTC time and no web UI.

    ``checkpoint_dir`` becomes ``spark.checkpoint.dir``; on a single machine a
    fresh temporary folder is used when none is given.
    """
    checkpoint_dir = checkpoint_dir or tempfile.mkdtemp(prefix="ledgerscope-")
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("ledgerscope")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", checkpoint_dir)
        .getOrCreate()
    )
    spark.sparkContext.setCheckpointDir(checkpoint_dir)
    spark.sparkContext.setLogLevel("ERROR")
    return spark
