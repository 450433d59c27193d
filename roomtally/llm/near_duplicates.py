"""Near-duplicate detection using an LSH forest with exact verification.

1. Exact duplicates are removed first, keeping the smallest id as the representative.
2. The forest generates a bounded number of candidates per text, verified on full shingle sets.
3. The forest does not compare all pairs in dense regions. Texts that fall in dense regions in many
   trees therefore also go through a prefix-filter join on their rarest shingles, which has no false
   negatives. Components are compared first, so large near-duplicate clusters only generate pairs
   when their size bounds allow a match.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtally.llm.columns import (
    Fields,
    column,
    deduplicate_by_keys,
    map_texts,
    text_or_empty,
)
from roomtally.llm.components import connected_components
from roomtally.llm.forest import EXTRA_TREES, LshForest
from roomtally.llm.sieve import IdBloomFilter
from roomtally.operators.joins import KEY_HASH, Lookup, find_skewed_keys, lookup_join
from roomtally.scratch import checkpointed, checkpoint_with_metrics, staged

_WITHIN_REACH = "size <= other.reach AND other.size <= reach"


def group_near_duplicates(
    documents: DataFrame,
    forest: LshForest = LshForest(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Text
    is split into words on ASCII whitespace, with A to Z lowercased. Null texts and texts without
    words never match. Ids must be integers; rows with a null id are dropped. Each id is assumed to
    identify one text, so duplicate rows get the same result. Other columns are ignored, and empty
    input yields no rows.
    """
    texts = documents.select(
        column(id_column).cast("bigint").alias("id"),
        text_or_empty(text_column).alias("text"),
    ).filter("id IS NOT NULL")
    schema = "size long, regions array<long>, labels binary"
    signatures = texts.select(
        "id",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        map_texts(F.col("text"), schema, forest.signatures).alias("signature"),
    )
    signatures = staged(signatures.select("id", "digest", "signature.*"))

    non_empty_df = signatures.filter("size > 0")
    exact_duplicates = checkpointed(
        _find_exact_duplicates(non_empty_df.select("id", "digest"))
    )
    deduplicated_df = staged(
        IdBloomFilter(exact_duplicates.select("id")).without(
            non_empty_df.drop("digest"), F.col("id")
        )
    )
    components = _find_components(deduplicated_df, texts, forest).withColumnRenamed(
        "id", "first"
    )

    members = signatures.select("id", "size").join(
        exact_duplicates.hint("merge"), "id", "left"
    )
    members = members.withColumn("first", F.coalesce("first", "id"))
    component_id = F.coalesce("component", "first")
    return lookup_join(members, components, ["first"]).select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        (F.col("id") == component_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    forest: LshForest = LshForest(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that ``group_near_duplicates`` marks as duplicates, leaving the rest unchanged.

    Rows with the same id and text are also deduplicated to one row. Rows with a null id are always
    kept.
    """
    groups = group_near_duplicates(documents, forest, id_column, text_column)
    id_stats = groups.groupBy("doc_id").agg(
        F.every("kept").alias("kept"), F.count("*").alias("n")
    )
    duplicates, metrics = checkpoint_with_metrics(
        id_stats.filter("n > 1 OR NOT kept"), repeated=F.count_if("kept")
    )
    row_id = column(id_column)
    unique_df = IdBloomFilter(duplicates.select("doc_id")).without(documents, row_id)
    if not metrics["repeated"]:
        return unique_df
    repeated_id_df = IdBloomFilter(duplicates.filter("kept").select("doc_id")).only(
        documents, row_id
    )
    return unique_df.union(
        deduplicate_by_keys(
            repeated_id_df, row_id, F.sha2(text_or_empty(text_column), 256)
        )
    )


def _find_exact_duplicates(digests: DataFrame) -> DataFrame:
    """Map each exact duplicate's ``id`` to ``first``, the smallest id with the same digest."""
    groups = digests.groupBy("digest").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    duplicates = lookup_join(
        digests, groups.filter("first < last").drop("last"), ["digest"], "inner"
    )
    return (
        duplicates.filter("id != first")
        .groupBy("id")
        .agg(F.min("first").alias("first"))
    )


def _find_components(
    signed: DataFrame, texts: DataFrame, forest: LshForest
) -> DataFrame:
    """Return the connected ``component`` of every ``id`` that has a near duplicate."""
    candidates, metrics = checkpoint_with_metrics(
        _proposals(signed, forest), buried=F.count_if("is_buried")
    )
    candidate_ids = candidates.select(
        F.explode(F.array_append("partners", F.col("id"))).alias("id")
    )
    text_lookup = Lookup(
        IdBloomFilter(candidate_ids).only(texts, F.col("id")).dropDuplicates(["id"]),
        ["id"],
    )
    pairs = candidates.select("id", F.explode("partners"))
    components = connected_components(_confirmed(pairs, text_lookup, forest))
    if not metrics["buried"]:
        return components

    dense_ids = candidates.filter("is_buried").select("id")
    texts = IdBloomFilter(dense_ids).only(text_lookup.rows, F.col("id"))
    prefixes = _select_prefix_shingles(
        _relabel_components(dense_ids, components), texts, forest
    )
    text_lookup = text_lookup.narrowed(texts, ["id"])
    component_pairs = _find_candidate_component_pairs(prefixes)
    if not component_pairs.totals["largest"]:
        return components

    # One edge is enough to merge two components, so try the best candidates of large ones first.
    if component_pairs.totals["largest"] > forest.leaf_size:
        pairs = component_pairs.rows.filter(F.col("texts") > forest.leaf_size).select(
            "id", "other.id"
        )
        if (
            merged_df := _merged(components, _confirmed(pairs, text_lookup, forest))
        ) is not components:
            components = merged_df
            prefixes = _relabel_components(prefixes, merged_df)
            component_pairs = _find_candidate_component_pairs(prefixes)
    return _merged(
        components,
        _confirmed(
            _find_candidate_text_pairs(prefixes, component_pairs), text_lookup, forest
        ),
    )


def _merged(components: DataFrame, links: DataFrame) -> DataFrame:
    """Merge components connected by ``links``. Return the same object if ``links`` is empty."""
    links, metrics = checkpoint_with_metrics(links, links=F.count("*"))
    if not metrics["links"]:
        return components
    return connected_components(links.union(components.filter("id != component")))


def _relabel_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Update each row's ``component`` from ``components``, defaulting to its own ``id``."""
    joined_df = rows.drop("component").join(components.hint("merge"), "id", "left")
    return checkpointed(
        joined_df.withColumn("component", F.coalesce("component", "id"))
    )


def _proposals(signed: DataFrame, forest: LshForest) -> DataFrame:
    """Return ids that have LSH candidates (``partners``) or many dense regions (``is_buried``)."""
    assignments = _salt_large_regions(
        signed.select("id", F.posexplode("regions").alias("tree", "region"))
    )
    # Most documents only fall in singleton regions; filter those out to avoid shuffling their labels.
    counted_df = assignments.withColumn(
        "members", F.count("*").over(Window.partitionBy("region"))
    )
    collisions = counted_df.filter("members > 1 OR is_split").drop("members")
    labels = signed.drop("regions").dropDuplicates(["id"]).hint("merge")
    matches = (
        collisions.join(labels, "id")
        .repartition("region")
        .sortWithinPartitions("region")
    )
    matches = matches.mapInArrow(
        forest.search, "id long, partner long, differ int, is_crowded boolean"
    )

    has_hub = F.col("is_crowded") & F.col("partner").isNotNull()
    nearest_hub = F.min(F.when(has_hub, F.struct("differ", "partner")))["partner"]
    first_hub = F.min(F.when(has_hub, F.col("partner")))
    neighbours = F.collect_set(F.when(~F.col("is_crowded"), F.col("partner")))
    candidate_ids = F.array_union(
        neighbours, F.array_compact(F.array(nearest_hub, first_hub))
    )
    needs_prefix_join = F.count_if("is_crowded") > EXTRA_TREES
    candidates = matches.groupBy("id").agg(
        candidate_ids.alias("partners"), needs_prefix_join.alias("is_buried")
    )
    return candidates.filter("is_buried OR size(partners) > 0")


def _salt_large_regions(assignments: DataFrame) -> DataFrame:
    """Salt skewed region keys to split regions that are too large for one task."""
    skewed_keys = find_skewed_keys(assignments, ["region"])
    if skewed_keys is None:
        return assignments.withColumn("is_split", F.lit(False))
    keyed_df = assignments.withColumn(KEY_HASH, F.xxhash64("region"))
    salt = F.pmod(F.xxhash64("id"), F.col("_salts"))
    salted_columns = {
        "region": F.xxhash64("region", salt),
        "is_split": F.col("_salts").isNotNull(),
    }
    salted_df = keyed_df.join(F.broadcast(skewed_keys), KEY_HASH, "left").withColumns(
        salted_columns
    )
    return salted_df.select(*assignments.columns, "is_split")


def _confirmed(pairs: DataFrame, texts: Lookup, forest: LshForest) -> DataFrame:
    """Return the distinct id pairs whose texts pass the exact similarity check."""
    ordered_ids = F.greatest("one", "other").alias("high"), F.least(
        "one", "other"
    ).alias("low")
    distinct_pairs = checkpointed(
        pairs.toDF("one", "other").select(*ordered_ids).filter("high != low").distinct()
    )
    for side in ("low", "high"):
        distinct_pairs = texts.narrowed(
            texts.rows.toDF(side, f"{side}_text"), [side]
        ).join_to(distinct_pairs, "inner")

    def compare(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        return forest.are_linked(left_texts, right_texts)

    is_near_duplicate = F.arrow_udf(compare, "boolean").asNondeterministic()
    return distinct_pairs.filter(is_near_duplicate("low_text", "high_text")).select(
        "high", "low"
    )


def _select_prefix_shingles(
    buried: DataFrame, texts: DataFrame, forest: LshForest
) -> DataFrame:
    """Return each text's prefix: every ``shingle`` that could be the first it shares with a match.

    Shingles are ordered globally, rarest first, excluding those found in only one component. The
    overlap of two texts is at most the suffix length from their first shared shingle, which gives
    an upper bound (``reach``) on the ``size`` of a matching text.
    """

    def hash_shingles(chunk: pa.Array) -> Fields:
        return {"shingles": forest.hashed_shingles(chunk)}

    shingles = map_texts(F.col("text"), "shingles array<long>", hash_shingles)[
        "shingles"
    ]
    shingle_sets = (
        buried.join(texts.hint("merge"), "id")
        .withColumn("shingles", shingles)
        .drop("text")
    )
    sets_with_size = checkpointed(shingle_sets).withColumn(
        "size", F.size("shingles").cast("bigint")
    )
    postings = sets_with_size.withColumn("shingle", F.explode("shingles")).drop(
        "shingles"
    )

    spans_components = F.min("component") < F.max("component")
    doc_frequencies = (
        postings.groupBy("shingle")
        .agg(F.when(spans_components, F.count("*")).alias("n"))
        .dropna()
    )
    shared_postings = lookup_join(postings, doc_frequencies, ["shingle"], "inner")
    suffix_window = Window.partitionBy("id").orderBy(F.desc("n"), F.desc("shingle"))
    ranked_df = shared_postings.withColumn(
        "rest", F.row_number().over(suffix_window).cast("bigint")
    )
    min_percent = forest.min_percent
    max_match_size = F.floor((100 + min_percent) * F.col("rest") / min_percent) - F.col(
        "size"
    )
    prefixes = ranked_df.filter(100 * F.col("rest") >= min_percent * F.col("size"))
    return checkpointed(
        prefixes.select(
            "shingle", "component", "id", "size", max_match_size.alias("reach")
        )
    )


def _find_candidate_component_pairs(prefixes: DataFrame) -> Lookup:
    """For each shingle and component, find every ``other`` component that could match on it.

    Each component is summarised by its text count (``texts``), minimum ``size``, maximum ``reach``
    and best candidate ``id``. The ``largest`` metric is the maximum text count on a side of any pair.
    """
    keys = ["shingle", "component"]
    best_candidate = F.max_by(
        "id", F.struct(F.col("reach") - F.col("size"), "id")
    ).alias("id")
    size_bounds = F.min("size").alias("size"), F.max("reach").alias("reach")
    summaries = prefixes.groupBy(keys).agg(
        F.count("*").alias("texts"), best_candidate, *size_bounds
    )
    summaries = checkpointed(summaries)
    summary = F.struct("size", "component", "reach", "id", "texts")
    # If a pair passes the size filter, its smaller side satisfies size <= reach. Texts that share a
    # template but overlap too little to match fail this, so they are never paired, however numerous.
    smaller_side = summaries.filter("size <= reach").select(
        "shingle", summary.alias("other")
    )
    pairs = lookup_join(summaries, smaller_side, ["shingle"], "inner").withColumn(
        "own", summary
    )
    both_directions = F.stack(F.lit(2), "own", "other", "other", "own").alias(
        "own", "other"
    )
    pairs = (
        pairs.filter("other < own")
        .filter(_WITHIN_REACH)
        .select("shingle", both_directions)
    )
    component_pairs = pairs.select(
        "shingle", "own.component", "own.id", "own.texts", "other"
    )
    return Lookup(component_pairs, keys, largest=F.max("texts"))


def _find_candidate_text_pairs(
    prefixes: DataFrame, component_pairs: Lookup
) -> DataFrame:
    """Expand component pairs to text pairs, pruning texts by the other component's size bounds."""
    pair_lookup = component_pairs.narrowed(
        component_pairs.rows.drop("id", "texts"), component_pairs.keys
    )
    component_columns = "component", "other.component"
    join_key = F.xxhash64(
        "shingle", F.least(*component_columns), F.greatest(*component_columns)
    )
    candidates = pair_lookup.join_to(prefixes, "inner").filter(_WITHIN_REACH)
    is_lower = F.expr("component < other.component AS is_lower")
    candidates = checkpointed(
        candidates.select(join_key.alias("key"), is_lower, "id", "size", "reach")
    )
    lower_side = candidates.filter("is_lower").selectExpr(
        "key", "struct(id, size, reach) AS other"
    )
    pairs = lookup_join(candidates.filter("NOT is_lower"), lower_side, ["key"], "inner")
    return pairs.filter(_WITHIN_REACH).select("id", "other.id")
