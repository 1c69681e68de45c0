"""Rows of a scan reach all cores, however the table is stored."""

from __future__ import annotations

from pyspark.sql import functions as F

from hirescope.session import spread


def test_a_single_row_group_is_dealt_evenly(spark, tmp_path):
    path = f"{tmp_path}/table"
    spark.range(1000).coalesce(1).write.parquet(path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        assert spark.read.parquet(path).rdd.getNumPartitions() >= 4
        sizes = [r["count"] for r in spread(spark.read.parquet(path)).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sum(sizes) == 1000 and max(sizes) <= 300
