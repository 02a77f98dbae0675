"""SparkSession configuration tuned for these jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"
_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# The candidates stream keeps one state row per registration, which would not fit in executor heap memory.
_ROCKSDB_SETTINGS = {
    _STATE_PROVIDER_KEY: f"{_STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    # Tracking the state row count for progress reports adds an extra read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **_ROCKSDB_SETTINGS,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Yearly jobs and streaming micro-batches reuse the same generated code; the default caches only 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The JVM does not JIT-compile larger methods. Splitting CSV lines into about 80 columns would generate one.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # No job adds session artifacts, and a per-session class loader slows down every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site costs several JVM round trips per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, `spark-submit` determines it."""
    builder = SparkSession.builder.appName("scoregap").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def use_rocksdb_state_store(spark: SparkSession) -> None:
    """Use RocksDB instead of the on-heap state store for new streams, unless a provider is already configured."""
    if spark.conf.get(_STATE_PROVIDER_KEY, None) is None:
        for key, value in _ROCKSDB_SETTINGS.items():
            spark.conf.set(key, spark.conf.get(key, value))
