"""Spark session setup for the CLI, and library-specific tuning settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """A size threshold read from the session config. It affects the query plan, never the result."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


ARCHIVE_BYTES = Setting("spark.starlex.archiveBytes", 256 * 1024 * 1024)
BROADCAST_BYTES = Setting("spark.starlex.broadcastBytes", 64 * 1024 * 1024)
COMMON_WORDS = Setting("spark.starlex.commonWords", 1_000_000)
HOT_KEY_ROWS = Setting("spark.starlex.hotKeyRows", 1_000_000)
INLINE_STOP_WORDS = Setting("spark.starlex.inlineStopWords", 10_000)
TASK_ROWS = Setting("spark.starlex.taskRows", 1_000_000)

# Streaming word counts keep the whole vocabulary in state, which may not fit in executor heap memory.
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_session(
    app_name: str = "starlex", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and parallelism are left to ``spark-submit``."""
    settings = {
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        **(conf or {}),
    }
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
