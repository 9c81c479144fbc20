"""Test partition count selection."""

from starcast.settings import loop_partitions


def test_loop_partitions_align_with_default_parallelism(spark):
    assert spark.sparkContext.defaultParallelism == 4
    row_counts = [0, 15_000, 1_000_000, 40_000_000, 41_000_000]
    assert [loop_partitions(spark, n_rows) for n_rows in row_counts] == [1, 2, 4, 4, 8]
