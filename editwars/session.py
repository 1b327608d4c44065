"""Recommended Spark settings for the jobs of this package."""

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar buckets (day, month and year
# rollups truncate in the session time zone), adaptive execution (coalesced
# shuffle partitions, skew-join splitting), partition-wise overwrites and a
# disk-backed streaming state store.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (deduplication keys, running totals) kept on local disk
    # instead of executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(builder: SparkSession.Builder, **extra: str) -> SparkSession.Builder:
    """Apply the recommended settings (and ``extra``) to a session builder."""
    for key, value in {**RECOMMENDED_CONF, **extra}.items():
        builder = builder.config(key, value)
    return builder
