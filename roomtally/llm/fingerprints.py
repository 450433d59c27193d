"""FracMinHash text sketches, built using only native Spark expressions.

A sketch keeps every shingle hash in the lowest ``1 / scale`` of the hash range. Its size grows with
the text, so a short text can be detected inside a much longer one, and the union of sketches equals
the sketch of the union. Only fingerprints built with the same settings can be compared or merged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.llm.columns import (
    column,
    let,
    make_temp_column_name,
    text_or_empty,
    split_words,
)
from roomtally.operators.joins import lookup_join


def compute_fingerprint(text: Column, shingle_words: int = 5, scale: int = 8) -> Column:
    """Return a text's sorted shingle ``hashes`` up to the threshold and a ``digest`` of its words.

    The text is lowercased and split on ASCII whitespace. Text with fewer than ``shingle_words``
    words forms a single shingle, and null or blank text has none. The digest distinguishes texts
    that are too short to retain any hash.
    """
    if shingle_words < 1 or scale < 1:
        raise ValueError("shingle_words and scale must be positive")
    max_hash = ((1 << 63) - 1) // scale

    def fingerprint_words(words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            shingle = (F.get(words, start + offset) for offset in range(shingle_words))
            return F.shiftrightunsigned(F.xxhash64(*shingle), 1)

        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0))
        )
        starts = F.when(F.size(words) > 0, starts).otherwise(F.array())
        sampled_hashes = F.filter(
            F.transform(starts, hash_shingle), lambda value: value <= max_hash
        )
        hashes = F.sort_array(F.array_distinct(sampled_hashes))
        return F.struct(F.xxhash64(words).alias("digest"), hashes.alias("hashes"))

    return let(split_words(F.lower(F.coalesce(text, F.lit("")))), fingerprint_words)


def with_fingerprints(
    documents_df: DataFrame,
    shingle_words: int = 5,
    scale: int = 8,
    text_column: str = "text",
    name: str = "fingerprint",
) -> DataFrame:
    """Add a column with ``compute_fingerprint`` of each text, without filtering or shuffling."""
    return documents_df.withColumn(
        name, compute_fingerprint(text_or_empty(text_column), shingle_words, scale)
    )


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint in hexadecimal as ``digest:hash,hash,...``."""
    hashes = F.array_join(
        F.transform(fingerprint.hashes, lambda value: F.hex(value)), ","
    )
    return F.concat(F.hex(fingerprint.digest), F.lit(":"), hashes)


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of shingles in ``query`` that also occur in ``reference``.

    If ``query`` has no hashes, return 1 when the digests match and 0 otherwise.
    """
    return _share(query, reference, F.size(query.hashes))


def estimate_jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity. Two empty sketches compare by digest, as in ``containment``."""
    return _share(left, right, F.size(F.array_union(left.hashes, right.hashes)))


def merge_sketches(
    df: DataFrame, by: Sequence[str] = (), name: str = "fingerprint"
) -> DataFrame:
    """Union the sketches in each group, with one row per ``hash`` so the result can be any size."""
    hashes = F.explode(column(name).hashes).alias(
        make_temp_column_name(df.select(*map(column, by)), "hash")
    )
    return df.select(*map(column, by), hashes).distinct()


def compute_corpus_containment(
    documents_df: DataFrame,
    corpus_df: DataFrame,
    id_column: str = "doc_id",
    name: str = "fingerprint",
) -> DataFrame:
    """Return ``n_hashes`` and ``containment`` in the merged corpus sketch for each ``doc_id``.

    Containment is null for a document with no hashes. Rows with the same id are aggregated.
    """
    doc_hashes_df = documents_df.select(
        column(id_column).alias("doc_id"),
        F.explode_outer(column(name).hashes).alias("hash"),
    )
    corpus_hashes_df = merge_sketches(corpus_df, name=name).withColumn(
        "is_shared", F.lit(True)
    )
    joined_df = lookup_join(doc_hashes_df, corpus_hashes_df, ["hash"])
    containment_ratio = F.try_divide(F.count("is_shared"), F.count("hash")).alias(
        "containment"
    )
    return joined_df.groupBy("doc_id").agg(
        F.count("hash").alias("n_hashes"), containment_ratio
    )


def _share(left: Column, right: Column, denominator: Column) -> Column:
    intersection_size = F.size(F.array_intersect(left.hashes, right.hashes))
    return F.coalesce(
        F.try_divide(intersection_size, denominator),
        (left.digest == right.digest).cast("double"),
    )
