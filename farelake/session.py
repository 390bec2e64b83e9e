"""SparkSession builders tuned for this library's workloads. The library itself runs on any session."""

import os

from pyspark.sql import SparkSession

# These must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The offer query plans are wide. Capturing a call site per expression, or recompiling generated code
    # for each micro-batch, takes longer than processing a small batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}
# Applied only if not already set by the cluster or the caller.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ui.explainMode": "simple",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The trip price stream keeps a state row for every trip ever seen, so store the state on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms4g -XX:ReservedCodeCacheSize=512m",
    # Fares and responses compress by 10x or more, so even a few megabytes are worth partitioning across cores.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the value passed to ``spark-submit`` applies."""
    builder = SparkSession.builder.appName("farelake").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def build_local_session(
    cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with one shuffle partition per core, using all cores by default."""
    cores = cores or os.cpu_count()
    base_settings = {**LOCAL_SETTINGS, "spark.sql.shuffle.partitions": str(cores)}
    return build_session(f"local[{cores}]", base_settings | (settings or {}))
