"""Weighted mixing of sources into shuffled shards, using only DataFrame operations.

Each source's documents are concatenated in random order, repeated to reach its target size, and
split into blocks. A splitting tree assigns the blocks to shards, and each shard is shuffled
independently. The plan uses only ids and sizes, so text is shuffled only if the mix is written out.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtally.llm.columns import (
    WORD_PATTERN,
    column,
    deduplicate_by_keys,
    make_temp_column_name,
    text_or_empty,
)
from roomtally.llm.splitting_tree import assign_blocks_to_shards
from roomtally.operators.joins import Lookup
from roomtally.operators.ranking import with_running_total
from roomtally.scratch import checkpointed, checkpoint_with_metrics

# Capped because each splitting tree node stores one value per source.
MAX_SOURCES = 10_000

# Modular multiplication by a prime larger than any block count permutes the block indices.
_MERSENNE_PRIME = (1 << 61) - 1

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """The sampled documents of a mix and their shard assignments.

    ``documents`` has one row per ``doc_id``, with ``source``, ``size``, ``source_size`` and
    ``target``. ``draws`` has one row per sampled copy, with ``doc_id``, ``epoch``, ``shard`` and
    ``order``, the random sort key within the shard.
    """

    documents: DataFrame
    draws: DataFrame

    def usage(self) -> DataFrame:
        """Return the documents with their sample count (``copies``) and sampled words (``taken``)."""
        copy_counts = self.draws.groupBy("doc_id").agg(F.count("*").alias("copies"))
        usage_df = self.documents.join(
            copy_counts.hint("merge"), "doc_id", "left"
        ).fillna({"copies": 0})
        return usage_df.withColumn("taken", F.col("copies") * F.col("size"))

    def arrange(self, documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
        """Return one input row per draw, partitioned by shard and randomly ordered within it.

        The input is deduplicated by id, keeping the first row by content hash.
        """
        draw_column = make_temp_column_name(documents, "draw")
        deduplicated_df = deduplicate_by_keys(documents, column(id_column))
        draws = self.draws.select(F.struct("*").alias(draw_column)).hint("merge")
        sampled_df = deduplicated_df.join(
            draws, column(id_column) == F.col(draw_column).doc_id
        )
        shard = F.col(draw_column).shard
        sort_key = F.col(draw_column).order
        return (
            sampled_df.repartition(shard)
            .sortWithinPartitions(shard, sort_key)
            .drop(draw_column)
        )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    shard_blocks: int = 64,
    seed: int = 0,
    columns: Sequence[str] = ("doc_id", "source", "text"),
) -> MixPlan:
    """Plan a mix of ``share`` times the total word count, allocated to sources by ``weights``.

    ``weights`` is either a mapping by source (default 0) or a list cycled over the sources in code
    point order. Null counts as a source and sorts last. Each source is capped at ``max_epochs``
    epochs, and any shortfall is redistributed to the other sources by weight.

    Documents are never split, and their sample counts within a source differ by at most one. A
    source deviates from its target by at most half its longest document, usually by a few words.
    Null texts and texts without words are never sampled. Rows with a null id are dropped, and
    duplicate ids count once, using the longest text. Empty input yields an empty mix. Raises
    ``ValueError`` for more than ``MAX_SOURCES`` sources.
    """
    id_column, source_column, text_column = columns
    word_counts = documents.filter(column(id_column).isNotNull()).select(
        column(id_column).alias("doc_id"),
        F.regexp_count(text_or_empty(text_column), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size"),
        F.struct(column(source_column).cast("string").alias("source")).alias("key"),
    )
    longest_per_id = word_counts.groupBy("doc_id").agg(
        F.max(F.struct("size", "key")).alias("own")
    )
    doc_sizes = checkpointed(longest_per_id.select("doc_id", "own.*"))

    source_sizes = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    source_sizes, metrics = checkpoint_with_metrics(
        source_sizes, sources=F.count("*"), words=F.sum("source_size")
    )
    if metrics["sources"] > MAX_SOURCES:
        raise ValueError(f"{source_column} holds more than {MAX_SOURCES} sources")
    targets = _with_targets(
        source_sizes, weights, share * (metrics["words"] or 0), max_epochs
    )
    quotas = targets.withColumn("words", F.round("target").cast("bigint"))
    quotas = quotas.withColumn("blocks", F.ceil(F.col("words") / block_words))
    source_lookup = Lookup(quotas, ["key"], blocks=F.sum("blocks"))
    enriched_df = source_lookup.join_to(doc_sizes, "inner")

    n_shards = math.ceil((source_lookup.totals["blocks"] or 0) / shard_blocks)
    shard_assignments = assign_blocks_to_shards(
        source_lookup.rows, n_shards, shard_blocks, seed
    )
    slot_assignments = _assign_slots(
        _select_documents(enriched_df.filter("size > 0"), seed), block_words, seed
    )
    draws = slot_assignments.join(
        shard_assignments.hint("merge"), ["source_index", "slot"]
    )
    sort_key = F.xxhash64(F.lit(seed), "doc_id", "epoch").alias("order")
    return MixPlan(
        enriched_df.select("doc_id", "key.source", "size", "source_size", "target"),
        draws.select("doc_id", "epoch", "shard", sort_key),
    )


def _with_targets(
    sources: DataFrame, weights: Weights, word_budget: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target`` word count by water-filling, capped at ``max_epochs`` epochs.

    Sources are ordered by when they saturate. Each row computes the level (words per unit weight)
    needed if all earlier sources are saturated, and the final level is the maximum of these. The
    unpartitioned windows process only one row per source.
    """
    name_window = Window.orderBy(F.col("key.source").asc_nulls_last())
    preceding_rows = (Window.unboundedPreceding, -1)
    indexed_df = sources.withColumns(
        {
            "source_index": F.row_number().over(name_window) - 1,
            "source_start": F.sum("source_size").over(name_window)
            - F.col("source_size"),
            "limit": F.col("source_size") * max_epochs,
        }
    ).withColumn("weight", _weight(weights))

    saturation_window = Window.orderBy(
        F.try_divide("limit", "weight").asc_nulls_last(), "source_index"
    )
    allocated_words = F.coalesce(
        F.sum("limit").over(saturation_window.rowsBetween(*preceding_rows)), F.lit(0)
    )
    remaining_weight = F.sum("weight").over(
        saturation_window.rowsBetween(0, Window.unboundedFollowing)
    )
    levels = indexed_df.withColumn(
        "level", F.try_divide(word_budget - allocated_words, remaining_weight)
    )
    level = F.coalesce(F.max("level").over(Window.partitionBy()), F.lit(0.0))
    target = F.least(F.col("limit"), level * F.col("weight"))
    return levels.withColumn("target", target).drop("limit", "weight", "level")


def _weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(0 <= value < math.inf for value in values):
        raise ValueError(
            "There must be weights, and they must be finite and not negative"
        )
    weight_array = F.lit([float(value) for value in values])
    if not isinstance(weights, Mapping):
        return weight_array[F.col("source_index") % len(values)]
    keys = F.array(
        *(F.struct(F.lit(name).cast("string").alias("source")) for name in weights)
    )
    position = F.array_position(keys, F.col("key")).cast("int")
    return F.coalesce(F.get(weight_array, position - 1), F.lit(0.0))


def _select_documents(documents: DataFrame, seed: int) -> DataFrame:
    """Compute each document's ``start`` offset in its permuted source and its number of ``copies``."""
    required_columns = [
        "doc_id",
        "size",
        "source_index",
        "source_start",
        "source_size",
        "words",
        "blocks",
    ]
    sort_keys = ["source_index", F.xxhash64(F.lit(seed), "doc_id"), "doc_id"]
    running_totals = with_running_total(
        documents.select(required_columns), sort_keys, "size", "total"
    )
    start = F.col("total") - F.col("size") - F.col("source_start")
    remaining_words = F.col("words") % F.col("source_size") - start
    doc_offsets = checkpointed(
        running_totals.withColumns({"start": start, "room": remaining_words})
    )

    filler_lookup = Lookup(
        _select_filler_documents(doc_offsets.filter("size > room")), ["doc_id"]
    )
    has_extra_copy = (F.col("size") <= F.col("room")) | F.col("is_filler").isNotNull()
    copies = F.expr("words div source_size") + has_extra_copy.cast("int")
    return filler_lookup.join_to(doc_offsets, unique=True).withColumn("copies", copies)


def _select_filler_documents(remaining_df: DataFrame) -> DataFrame:
    """Select documents to fill the unused word quota in each source's final, partial epoch.

    Takes one candidate per size bucket and greedily selects the longest that fit. The shortest
    remaining candidate is then added if overshooting brings the total closer to the target.
    """
    size_bucket = F.floor(8 * F.log2("size"))
    candidates = remaining_df.groupBy("source_index", size_bucket).agg(
        F.max("room").alias("gap"),
        F.max_by(F.struct("size", "doc_id"), "room").alias("offer"),
    )
    candidates_by_source = candidates.groupBy("source_index").agg(
        F.max("gap").alias("gap"),
        F.sort_array(F.collect_list("offer"), False).alias("offers"),
    )

    def make_state(gap: Column, selected: Column) -> Column:
        return F.struct(gap.alias("gap"), selected.alias("taken"))

    def add_if_fits(acc: Column, candidate: Column) -> Column:
        next_state = make_state(
            acc.gap - candidate.size, F.array_append(acc.taken, candidate)
        )
        return F.when(candidate.size <= acc.gap, next_state).otherwise(acc)

    def add_shortest_if_closer(acc: Column) -> Column:
        shortest = F.array_min(F.array_except("offers", acc.taken))
        with_shortest = F.when(
            shortest.size < 2 * acc.gap, F.array_append(acc.taken, shortest)
        )
        return with_shortest.otherwise(acc.taken)

    selected = F.aggregate(
        "offers",
        make_state(F.col("gap"), F.slice("offers", 1, 0)),
        add_if_fits,
        add_shortest_if_closer,
    )
    return candidates_by_source.select(
        F.explode(selected.doc_id).alias("doc_id"), F.lit(True).alias("is_filler")
    )


def _assign_slots(selected_df: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Explode to one row per copy and add ``slot``, the permuted index of its starting block."""
    epochs = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    copies = selected_df.filter("copies > 0").withColumn("epoch", epochs)
    block_index = F.expr(
        f"least((epoch * source_size + start) div {block_words:d}, blocks - 1)"
    )
    affine_index = block_index.cast("decimal(18)") * _MERSENNE_PRIME + F.xxhash64(
        F.lit(seed), "source_index"
    )
    slot = F.pmod(affine_index, F.col("blocks")).cast("bigint")
    return copies.select("doc_id", "epoch", "source_index", slot.alias("slot"))
