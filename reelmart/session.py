"""SparkSession setup for command-line jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Applied unless overridden by spark-submit or the caller.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Lookups against tables too large to broadcast rely on AQE splitting skewed partitions.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use RocksDB because a week of streaming join state does not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_STARTUP_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to ``spark-submit``."""
    conf = _STARTUP_CONF | dict(overrides or {})
    spark = SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
    for key, value in DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
