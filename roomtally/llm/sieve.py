"""Filter documents by id, using a Bloom filter to avoid shuffling non-matching rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.llm.columns import make_temp_column_name
from roomtally.scratch import checkpoint_with_metrics

# Maximum rows in the broadcast filter. At two numbers per row, this keeps it under 100 MB.
MAX_FILTER_WORDS = 1 << 21

_IDS_PER_WORD = 6
_BITS_PER_ID = 4


class IdBloomFilter:
    """An arbitrarily large set of integer ids with a Bloom filter stored as 64-bit words.

    Only rows that pass the filter are shuffled. Joining them with the ids removes false positives,
    so results are exact. Hitting the ``max_words`` cap only raises the false positive rate.
    """

    def __init__(self, ids: DataFrame, max_words: int = MAX_FILTER_WORDS):
        self.ids, metrics = checkpoint_with_metrics(
            ids.toDF("id").distinct(), ids=F.count("*")
        )
        self.words = min(metrics["ids"] // _IDS_PER_WORD + 1, max_words)

    def only(self, df: DataFrame, row_id: Column) -> DataFrame:
        """Return the rows whose id is in the set (semi join)."""
        return self._joined(self._sifted(df, row_id, True), row_id, "left_semi")

    def without(self, df: DataFrame, row_id: Column) -> DataFrame:
        """Return the rows whose id is null or not in the set (anti join)."""
        false_positives_df = self._joined(
            self._sifted(df, row_id, True), row_id, "left_anti"
        )
        return self._sifted(df, row_id, False).union(false_positives_df)

    def _sifted(self, df: DataFrame, row_id: Column, might_contain: bool) -> DataFrame:
        join_key = make_temp_column_name(df, "word")
        bits_column = make_temp_column_name(df, "bits")
        word_index, mask = self._place(F.col("id"))
        bloom_df = self.ids.groupBy(word_index.alias(join_key)).agg(
            F.bit_or(mask).alias(bits_column)
        )
        word_index, mask = self._place(row_id)
        probed_df = df.join(
            F.broadcast(bloom_df), word_index == F.col(join_key), "left"
        )
        all_bits_set = F.col(bits_column).bitwiseAND(mask).eqNullSafe(mask)
        return probed_df.filter(all_bits_set == might_contain).drop(
            join_key, bits_column
        )

    def _joined(self, df: DataFrame, row_id: Column, how: str) -> DataFrame:
        join_key = make_temp_column_name(df, "wanted")
        return df.join(
            self.ids.toDF(join_key).hint("merge"), row_id == F.col(join_key), how
        )

    def _place(self, row_id: Column) -> tuple[Column, Column]:
        id_hash = F.xxhash64(row_id.cast("bigint"))
        shifts = (
            F.shiftright(id_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_ID)
        )
        one = F.lit(1).cast("bigint")
        bits = (
            F.call_function("shiftleft", one, shift.cast("int")) for shift in shifts
        )
        word_index = F.shiftrightunsigned(id_hash, 6 * _BITS_PER_ID) % self.words
        return word_index, reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
