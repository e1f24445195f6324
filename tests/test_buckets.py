"""Tests that bucketed writes never sort a whole bucket in one task. Data is synthetic."""

import pyarrow.parquet as pq

from tastemesh import settings
from tastemesh.sources.buckets import write_buckets


def test_bucket_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(settings.BYTES_PER_BUCKET.key, 16_000)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    write_buckets(
        session.range(4000).selectExpr("id", "id % 7 AS value"), str(tmp_path), "id"
    )
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("_n_buckets=2/*/part-*")
    ]
    assert sum(row_counts) == 4000 and max(row_counts) < 1000
