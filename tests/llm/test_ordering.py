import pytest
from pyspark.sql.functions import xxhash64

from stakeline.llm.ordering import sample_by_hash


@pytest.mark.parametrize(
    ("rows", "size"), [(0, 5), (3, 5), (200_000, 1), (200_000, 2_000)]
)
def test_sample_matches_prefix_of_global_sort(spark, rows, size):
    df = spark.range(0, rows, numPartitions=16)
    hash_col = xxhash64("id")
    assert sample_by_hash(df, hash_col, size).collect() == df.orderBy(hash_col).take(
        size
    )


def test_equal_hashes_are_ordered_by_tiebreaker(frame):
    df = frame([(1, "c"), (1, "a"), (1, "b")], "id long, name string")
    sample_df = sample_by_hash(df, xxhash64("id"), 2, "name")
    assert [row.name for row in sample_df.collect()] == ["a", "b"]
