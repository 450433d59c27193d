"""Tests that filtering by id is exact regardless of Bloom filter saturation."""

import pytest
from pyspark.sql import functions as F

from roomtally.llm.sieve import MAX_FILTER_WORDS, IdBloomFilter
from tests.comparison import collect_sorted_tuples
from tests.rows import table


@pytest.mark.parametrize("max_words", [1, 8, MAX_FILTER_WORDS])
@pytest.mark.parametrize("wanted", [range(0), range(-700, 700, 7)])
def test_splits_matched_and_unmatched_rows_exactly(spark, wanted, max_words):
    rows = [(row_id, "w", "b") for row_id in (None, -1001, -1001, *range(-1000, 1000))]
    df = table(spark, "wanted int, word string, BITS string", rows)
    bloom_filter = IdBloomFilter(
        table(spark, "id long", [(row_id,) for row_id in [*wanted] * 2]), max_words
    )
    assert collect_sorted_tuples(bloom_filter.only(df, F.col("wanted"))) == [
        r for r in rows if r[0] in wanted
    ]
    assert collect_sorted_tuples(bloom_filter.without(df, F.col("wanted"))) == [
        r for r in rows if r[0] not in wanted
    ]
