"""SparkSession helpers and the recommended configuration for this library."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every partition of one side is this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Jobs and micro-batches repeat the same stages, so let them reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Capturing the call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming queries accept arbitrarily late events, so their state must be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "tastemesh", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The library also works with any caller-provided session."""
    settings = {**RECOMMENDED_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def without_adaptive_execution(df: DataFrame) -> DataFrame:
    """Rebind ``df`` to a clone of its session with adaptive query execution (AQE) disabled.

    A long chain of stages with fixed partitioning gains nothing from replanning after each stage.
    The original session's configuration is unchanged, since other threads may be using it.
    """
    spark = df.sparkSession
    view_name = f"handed_over_{uuid.uuid4().hex}"
    df.createTempView(view_name)
    try:
        cloned_session = SparkSession(
            spark.sparkContext, spark._jsparkSession.cloneSession()
        )
        cloned_session.conf.set("spark.sql.adaptive.enabled", False)
        return cloned_session.table(view_name)
    finally:
        spark.catalog.dropTempView(view_name)
