"""SparkSession setup for the CLI. The library itself works with any classic session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each task writes only a few period partitions, so concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Accept sync states and manifests with duplicate JSON keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Every refresh reruns the same plans, which exceed the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Report queries run on CSV values. They expect case-sensitive names, implicit casts between
# strings and numbers as in coalesce(name, 0), and null on division by zero.
REPORT_SETTINGS = {
    "spark.sql.caseSensitive": "true",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.variable.substitute": "false",
}
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
# A builder that reuses an existing session also copies core settings, such as the checkpoint
# directory, into its runtime config. By default, setting these on another session is rejected.
_ACCEPT_CORE_SETTINGS = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with :data:`SETTINGS` and the given overrides."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("billgauge").config(map=settings).getOrCreate()


def create_report_session(spark: SparkSession) -> SparkSession:
    """Create a report session with the settings of ``spark`` plus :data:`REPORT_SETTINGS`.

    The session has its own temp views. It also pins the minimum partition count so file splits are
    deterministic across scans; otherwise they would depend on the current number of executors.
    """
    session = spark.newSession()
    split_settings = {
        _MIN_PARTITIONS_SETTING: str(spark.sparkContext.defaultParallelism)
    }
    current_settings = session.conf.getAll
    with default_settings(session, _ACCEPT_CORE_SETTINGS):
        for key, value in (
            split_settings | spark.conf.getAll | REPORT_SETTINGS
        ).items():
            if current_settings.get(key) != value:
                session.conf.set(key, value)
    return session


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
