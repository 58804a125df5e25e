"""SparkSession creation and default configuration for the jobs."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# The JVM does not JIT-compile methods above this size, which codegen can exceed on wide tables.
_CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every Column costs milliseconds per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    **_CODEGEN_SETTINGS,
}

# Defaults for streaming queries, applied unless the session already sets them.
STREAM_SETTINGS = {
    # Deduplication state retains every ID seen, so it must stay off the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    **_CODEGEN_SETTINGS,
}

# Prevents one thread from mistaking another's temporary defaults for explicit session settings.
_SETTINGS_LOCK = threading.RLock()


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session; the master, memory and `spark.checkpoint.dir` come from the cluster."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("leadlens").config(map=settings).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` for config keys that the session has not set."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
