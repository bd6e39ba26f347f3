"""Spark session configuration for command-line jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Performance and memory tuning only. These settings do not affect results.
RECOMMENDED_SETTINGS = {
    # 512 KB of compressed pages is enough work to justify a separate task.
    "spark.sql.files.openCostInBytes": "512k",
    # By default, listing a micro-batch of small files launches one task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # The streaming jobs never evict keys, so their state must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
PYTHON_BATCH_BYTES = 2 << 20


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session configured with ``settings``, using recommended values for unset keys."""
    options = {**_STARTUP_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python workers at 2 MB, keeping any existing lower limit.

    A worker's memory grows to several times its largest batch, which can be 64 MB by default. A
    higher limit is lowered even if set explicitly, since a cluster may be tuned for much narrower
    rows. A row that exceeds the limit is still sent intact.
    """
    if (
        spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
        > PYTHON_BATCH_BYTES
    ):
        spark.conf.set(_BATCH_BYTES_SETTING, PYTHON_BATCH_BYTES)
