"""Assign exact per-source block quotas to shards, simulating a uniform shuffle with a binary tree.

The root holds every source's quota. Each node assigns a multivariate hypergeometric sample of its
blocks to its left child and the remainder to its right child, until each node covers one shard.
Sampling uses only hash-based Spark expressions, so task retries are deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.llm.columns import let
from roomtally.session import get_shuffle_partitions

# Repartition the nodes each time the tree has fanned out by a factor of 2**8.
_LEVELS_PER_STAGE = 8


def assign_blocks_to_shards(
    quotas: DataFrame, shards: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return a (``source_index``, ``slot``, ``shard``) row for each of every source's ``blocks``.

    Source indices are contiguous and zero-based, as are the slots within each source. Every shard
    except the last receives ``shard_blocks`` blocks.
    """
    depth = max(shards - 1, 0).bit_length()
    counts = F.sort_array(F.collect_list(F.struct("source_index", "blocks")))["blocks"]
    nodes = quotas.agg(counts.alias("counts")).select(
        F.lit(0).cast("bigint").alias("shard"),
        F.lit(1 << depth).cast("bigint").alias("span"),
        F.transform("counts", lambda count: count * 0).alias("firsts"),
        "counts",
    )
    children = _split_node(shard_blocks, seed)
    for level in range(1, depth + 1):
        nodes = nodes.select(F.inline(children)).filter(F.col("shard") < shards)
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                get_shuffle_partitions(quotas.sparkSession), "shard"
            )

    leaves = nodes.select("shard", F.posexplode(F.arrays_zip("firsts", "counts")))
    slots = F.sequence("col.firsts", F.col("col.firsts") + F.col("col.counts") - 1)
    return leaves.filter("col.counts > 0").select(
        F.col("pos").alias("source_index"), F.explode(slots).alias("slot"), "shard"
    )


def sample_hypergeometric(
    successes: Column, population: Column, draws: Column, key: Column
) -> Column:
    """Sample how many of a population's ``successes`` occur in ``draws`` without replacement.

    Uses the Gumbel-max trick. Tail outcomes with a total probability below 1e-21 (by Hoeffding's
    bound) are skipped, as they are too unlikely for the Gumbel noise to select.
    """
    mean = draws / F.greatest(population, F.lit(1)) * successes
    max_deviation = 5 * F.sqrt(F.least(successes, draws))
    low = F.greatest(
        F.lit(0), draws - (population - successes), F.floor(mean - max_deviation)
    )
    high = F.least(successes, draws, F.ceil(mean + max_deviation))

    def make_state(
        log_weight: Column, score: Column, outcome: Column, previous_best: Column | None
    ) -> Column:
        best = F.struct(score.alias("value"), outcome.alias("outcome"))
        best = best if previous_best is None else F.greatest(best, previous_best)
        return F.struct(log_weight.alias("log_weight"), best.alias("best"))

    def update_state(acc: Column, outcome: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, outcome), 12) + 0.5) / 2.0**52
        remaining_failures = population - successes - (draws - outcome)
        pmf_ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (remaining_failures + 1)
        )
        score = acc.log_weight - F.log(-F.log(uniform))
        return make_state(acc.log_weight + F.log(pmf_ratio), score, outcome, acc.best)

    initial_state = make_state(F.lit(0.0), F.lit(float("-inf")), low, None)
    return F.aggregate(F.sequence(low, high), initial_state, update_state).best.outcome


def _split_node(shard_blocks: int, seed: int) -> Column:
    """Return the two children of the node at ``shard`` with ``counts`` slots from ``firsts``."""
    shard = F.col("shard")
    first_slots = F.col("firsts")
    counts = F.col("counts")
    half_span = F.shiftright("span", 1)

    def make_state(
        population: Column, remaining_draws: Column, drawn: Column
    ) -> Column:
        return F.struct(
            population.alias("pool"),
            remaining_draws.alias("wanted"),
            drawn.alias("drawn"),
        )

    def sample_source(acc: Column, source_count: Column) -> Column:
        key = F.xxhash64(F.lit(seed), shard, half_span, F.size(acc.drawn))
        return let(
            sample_hypergeometric(source_count, acc.pool, acc.wanted, key),
            lambda n: make_state(
                acc.pool - source_count, acc.wanted - n, F.array_append(acc.drawn, n)
            ),
        )

    def make_node(*values: Column) -> Column:
        names = ("shard", "span", "firsts", "counts")
        return F.struct(*(value.alias(name) for value, name in zip(values, names)))

    def make_children(left_counts: Column) -> Column:
        right_first_slots = F.zip_with(
            first_slots, left_counts, lambda first, n: first + n
        )
        right_counts = F.zip_with(counts, left_counts, lambda count, n: count - n)
        return F.array(
            make_node(shard, half_span, first_slots, left_counts),
            make_node(shard + half_span, half_span, right_first_slots, right_counts),
        )

    total = F.aggregate(counts, F.lit(0).cast("bigint"), lambda acc, count: acc + count)
    initial_state = make_state(
        total, F.least(total, half_span * shard_blocks), F.array().cast("array<bigint>")
    )
    return let(F.aggregate(counts, initial_state, sample_source).drawn, make_children)
