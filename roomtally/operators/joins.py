"""Skew-aware joins between a large table and an aggregate derived from it."""

from collections.abc import Sequence
from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from roomtally.functions.missing import is_true
from roomtally.functions.names import quoted
from roomtally.schema import ROW_ID
from roomtally.scratch import checkpoint_with_metrics
from roomtally.session import (
    get_broadcast_threshold,
    get_hot_key_threshold,
    get_shuffle_partitions,
)

# Maximum number of hot keys, which keeps their broadcast under 2 MB.
MAX_HOT_KEYS = 100_000

KEY_HASH = "_key_hash"

# Maximum Bloom filter size in 64-bit words, which bounds its broadcast size.
MAX_FILTER_WORDS = 1 << 20
# Gives a false positive rate of about 1 in 200, or 1 in 30 at twice the load.
_KEYS_PER_WORD = 4


class Lookup:
    """A lookup table that is materialized and measured once, then joined to large tables by key.

    It is broadcast if its measured size is within the session's broadcast threshold, which avoids
    shuffling the large side. Otherwise both sides are shuffled, with hot keys salted.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], **aggregates: Column):
        """Checkpoint ``rows``, computing any ``aggregates`` into ``totals`` in the same pass."""
        self.keys = list(keys)
        row_bytes = " + ".join(
            _estimate_size_sql(quoted(f.name), f.dataType) for f in rows.schema
        )
        self.rows, self.totals = checkpoint_with_metrics(
            rows, bytes=F.expr(f"sum({row_bytes})"), **aggregates
        )
        self.is_small = (self.totals["bytes"] or 0) <= get_broadcast_threshold(
            rows.sparkSession
        )

    def narrowed(self, rows: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Return a lookup over a subset of these rows and columns, reusing the measured size."""
        subset = copy(self)
        subset.rows, subset.keys = rows, list(keys)
        return subset

    def hinted(self) -> DataFrame:
        """Add a join hint based on the measured size, since Spark's estimate can be far too low."""
        return self.rows.hint("broadcast" if self.is_small else "merge")

    def join_to(
        self, facts: DataFrame, how: str = "left", unique: bool = False
    ) -> DataFrame:
        """Return ``facts.join(lookup, keys, how)``, with the fact columns first and in order.

        ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'. Null keys never match. Set
        ``unique`` to skip skew detection when the join keys are unique in ``facts``.
        """
        if (
            self.is_small
            or unique
            or (hot_keys := find_skewed_keys(facts, self.keys)) is None
        ):
            joined = facts.join(self.hinted(), self.keys, how)
        else:
            joined = self._salted_join(facts, hot_keys, how)
        lookup_columns = [name for name in joined.columns if name not in facts.columns]
        return joined.select(*facts.columns, *lookup_columns)

    def join_where(self, facts: DataFrame, condition: Column) -> DataFrame:
        """Left-join fact rows that meet ``condition``. The rest get nulls and are never shuffled."""
        lookup_columns = [name for name in self.rows.columns if name not in self.keys]
        if self.is_small:
            masked = {name: F.when(condition, F.col(name)) for name in lookup_columns}
            return self.join_to(facts).withColumns(masked)
        joined = self.join_to(facts.filter(condition))
        return joined.unionByName(
            facts.filter(~is_true(condition)), allowMissingColumns=True
        )

    def pick_from(self, facts: DataFrame, how: str = "left_semi") -> DataFrame:
        """Run an 'inner' or 'left_semi' ``join_to``, pruning most unmatched rows before a shuffle.

        The join keys must be unique in ``facts``.
        """
        if not self.is_small and set(facts.columns) != set(self.keys):
            facts, _ = self.sift(facts)
        return self.join_to(facts, how, unique=True)

    def sift(self, facts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``facts`` into possible matches and definite non-matches using a Bloom filter.

        The join keys must be unique in ``facts``. The filter is applied map-side, so neither output
        is shuffled. If the lookup keys would overload it, they are first semi-joined with the fact
        keys. If too many remain, the false positive rate rises, but there are no false negatives.
        """
        keys = self.rows.select(self.keys)
        key_count = keys.count()
        if key_count > 2 * _KEYS_PER_WORD * MAX_FILTER_WORDS:
            matched_keys = self.join_to(
                facts.select(self.keys), "left_semi", unique=True
            )
            keys, metrics = checkpoint_with_metrics(matched_keys, count=F.count("*"))
            key_count = metrics["count"]
        word_index, mask = _bloom_word_and_mask(
            self.keys, min(key_count // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
        )
        # Cast to the fact key types, since equal numbers of different types hash differently.
        cast_keys = keys.select(
            *(F.col(n).try_cast(facts.schema[n].dataType) for n in self.keys)
        )
        bloom_filter = F.broadcast(
            cast_keys.groupBy(word_index.alias("_word")).agg(
                F.bit_or(mask).alias("_bits")
            )
        )
        might_match = (word_index == F.col("_word")) & (
            mask.bitwiseAND(F.col("_bits")) == mask
        )
        return facts.join(bloom_filter, might_match, "left_semi"), facts.join(
            bloom_filter, might_match, "left_anti"
        )

    def _salted_join(self, facts: DataFrame, hot: DataFrame, how: str) -> DataFrame:
        def with_salt_count(df: DataFrame) -> DataFrame:
            hashed = df.withColumn(KEY_HASH, F.xxhash64(*self.keys))
            return hashed.join(F.broadcast(hot), KEY_HASH, "left").fillna({"_salts": 1})

        # Derive the salt from row content so that partitioning is deterministic on task retries.
        salt_columns = (
            [ROW_ID] if ROW_ID in set(facts.columns) - set(self.keys) else facts.columns
        )
        salt = F.pmod(F.xxhash64(*salt_columns), F.col("_salts"))
        all_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
        salted_facts = with_salt_count(facts).select(
            *facts.columns, salt.alias("_salt")
        )
        replicated_lookup = with_salt_count(self.rows).select(
            *self.rows.columns, all_salts.alias("_salt")
        )
        return salted_facts.join(
            replicated_lookup.hint("merge"), [*self.keys, "_salt"], how
        ).drop("_salt")


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup`` to ``facts`` using ``Lookup``. The lookup is materialized eagerly."""
    return Lookup(lookup, keys).join_to(facts, how)


def filter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join a large table to a small set of ``keys``. Keys must be unique on both sides.

    Row ids follow load order, so a range filter on them lets the scan skip most files.
    """
    if ROW_ID not in keys.columns:
        return Lookup(keys, keys.columns).pick_from(table)
    lookup = Lookup(keys, keys.columns, low=F.min(ROW_ID), high=F.max(ROW_ID))
    in_range = F.col(ROW_ID).between(
        F.lit(lookup.totals["low"]), F.lit(lookup.totals["high"])
    )
    return lookup.pick_from(table.filter(in_range))


def find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Find the keys with too many rows for a single task, or return None if there are none.

    Returns each hot key's hash and number of salt buckets. A key is hot if its row count exceeds
    both the session's threshold and 1/MAX_HOT_KEYS of the total for all keys above that threshold.
    A hash collision only causes a rare key to be salted unnecessarily.
    """
    spark = rows.sparkSession
    threshold = get_hot_key_threshold(spark)
    key_counts = rows.groupBy(F.xxhash64(*keys).alias(KEY_HASH)).count()
    candidates, metrics = checkpoint_with_metrics(
        key_counts.filter(F.col("count") > threshold), total=F.sum("count")
    )
    if metrics["total"] is None:
        return None
    salt_count = F.least(
        F.ceil(F.col("count") / threshold), F.lit(4 * get_shuffle_partitions(spark))
    )
    hot_keys = candidates.filter(F.col("count") > metrics["total"] // MAX_HOT_KEYS)
    return hot_keys.select(KEY_HASH, salt_count.alias("_salts"))


def _bloom_word_and_mask(keys: Sequence[str], words: int) -> tuple[Column, Column]:
    """Return the Bloom filter word index for a row's key, and a mask with up to four bits set."""
    hash_sql = f"xxhash64({', '.join(map(quoted, keys))})"
    bits = (
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in range(0, 24, 6)
    )
    return F.expr(f"pmod(shiftright({hash_sql}, 24), {words:d})"), F.expr(
        " | ".join(bits)
    )


def _estimate_size_sql(value: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's size in bytes in a broadcast row."""
    if isinstance(data_type, StructType):
        field_sizes = (
            _estimate_size_sql(f"{value}.{quoted(f.name)}", f.dataType)
            for f in data_type
        )
        return " + ".join(["16L", *field_sizes])
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"32L + 8L * coalesce(array_size({value}), 0)"
    if isinstance(data_type, (ArrayType, MapType)):
        return f"32L + 8L * coalesce(octet_length(string({value})), 0)"
    return "8L"
