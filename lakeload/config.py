"""Session settings the jobs are designed for."""

from __future__ import annotations

# Adaptive execution re-plans joins and shuffle partition counts with runtime sizes, splits
# skewed join keys, and coalesces small shuffle partitions. Sessions times are UTC so that
# zone-less values and printed instants read the same everywhere.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def apply(spark, overrides: dict | None = None) -> None:
    for k, v in {**RECOMMENDED, **(overrides or {})}.items():
        spark.conf.set(k, v)
