"""Spark session setup for the CLI. Library functions work with any session passed to them."""

import os
import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs reuse the same expressions heavily, so raise the codegen cache limit from its default of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming queries run in cloned sessions, which would each recompile the generated code if isolated.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_MODE_SETTINGS = {
    "spark.driver.memory": "8g",
    # Tune GC for batch throughput over short pauses. A fixed-size young generation reuses the same memory pages.
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xmn1g -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    # On local disk, opening a file is nearly free and listing a directory is cheaper than launching a task.
    "spark.sql.files.openCostInBytes": str(256 * 2**10),
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
}

# Lake data expands to about 20 times its on-disk size in memory.
SPLIT_BYTES = 16 * 2**20

_settings_lock = threading.Lock()
_override_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session.

    Args:
        master: Master URL. A local master such as ``local[*]`` also applies the local mode settings. Defaults to the
            master passed to ``spark-submit``.
        settings: Spark settings that override this module's defaults.
    """
    builder = SparkSession.builder.appName("supplylake").config(map=DEFAULT_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_MODE_SETTINGS if master.startswith("local") else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session.

    Contexts may overlap across threads. Each setting is reference-counted and unset when its last context exits.
    """
    with _settings_lock:
        applied_keys = [
            key
            for key in settings
            if (spark, key) in _override_ref_counts or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            if (spark, key) not in _override_ref_counts:
                spark.conf.set(key, settings[key])
            _override_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for key in applied_keys:
                _override_ref_counts[spark, key] -= 1
                if not _override_ref_counts[spark, key]:
                    del _override_ref_counts[spark, key]
                    spark.conf.unset(key)


def use_small_splits(spark: SparkSession) -> AbstractContextManager:
    """Temporarily use smaller input splits, so each task can sort or aggregate its rows in memory."""
    return default_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES)}
    )
