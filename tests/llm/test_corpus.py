"""Tests that the partition count for compute-heavy stages scales with input size."""

from leadline.llm import corpus
from leadline.llm.corpus import repartition_for_compute, staged
from leadline.session import checkpoint


def partitions(df):
    return repartition_for_compute(df, "id").rdd.getNumPartitions()


def test_partition_count_scales_with_file_size_from_session_default_to_max(
    spark, monkeypatch
):
    df = staged(spark.range(5000).selectExpr("id", "md5(string(id)) AS text"))
    assert partitions(df) == 8

    monkeypatch.setattr(corpus, "FILE_BYTES_PER_PARTITION", 2**13)
    base_count = partitions(df)
    doubled_count = partitions(df.union(df))
    assert base_count > 16 and doubled_count in (2 * base_count - 1, 2 * base_count)

    monkeypatch.setattr(corpus, "MAX_PARTITIONS", 12)
    assert partitions(df) == 12


def test_estimated_sizes_do_not_increase_partition_count(spark, monkeypatch):
    monkeypatch.setattr(corpus, "FILE_BYTES_PER_PARTITION", 1)
    monkeypatch.setattr(corpus, "MAX_PARTITIONS", 12)
    unknown_size_df = spark.createDataFrame([(1,)], "id long")
    assert partitions(unknown_size_df) == partitions(checkpoint(spark.range(100))) == 8
