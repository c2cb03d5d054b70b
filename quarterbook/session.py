"""A Spark session tuned for these jobs. Job results do not depend on these settings."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Sketches are aggregated per account and quarter. Above this many groups, a task falls back
    # to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Clean up this application's checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every Column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Stages and micro-batches repeat their plans; these two settings let them reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with :data:`SETTINGS`, overridden by the caller's ``settings``.

    Omit ``master`` when running under ``spark-submit``.
    """
    conf = SparkConf().setAll(list({**SETTINGS, **(settings or {})}.items()))
    if master:
        conf.setMaster(master)
    return SparkSession.builder.appName("quarterbook").config(conf=conf).getOrCreate()
