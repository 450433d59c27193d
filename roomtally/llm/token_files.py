"""Compressed storage for token ids, with random access by document or block.

A store is a folder of two Parquet tables. Spark's commit protocol prevents partial output when an
executor is lost.

``code``
    One row with ``lengths`` (the bit length of each id's canonical Huffman code) and
    ``block_tokens``.
``shards``
    One row per document, sorted by ``doc_id`` across files, with ``start`` (its offset in the
    global token stream), ``n_tokens``, ``payload`` (the codes, most significant bit first) and
    ``checkpoints`` (the bit offset of each block of ``block_tokens`` tokens). Blocks can be decoded
    independently.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomtally import files
from roomtally.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    iter_chunk_slices,
    to_list_array,
    lengths_to_offsets,
)
from roomtally.llm.columns import Fields, column, map_texts
from roomtally.llm.huffman import HuffmanCode, compute_code_lengths
from roomtally.llm.id_ranges import IdRanges
from roomtally.llm.tokenizing import TOKEN_DTYPE
from roomtally.scratch import released_afterwards, staged
from roomtally.session import get_shuffle_partitions

ID_LIMIT = 1 << 22

_SHARD_SCHEMA = (
    "doc_id long, start long, n_tokens long, checkpoints array<long>, payload binary"
)


@released_afterwards()
def write_tokens(
    documents: DataFrame,
    folder: str,
    max_code_bits: int = 18,
    block_tokens: int = 128,
    shard_tokens: int = 1 << 24,
    id_column: str = "doc_id",
    tokens_column: str = "tokens",
) -> None:
    """Write the output of ``tokenize`` to a folder that does not already contain a store.

    The Huffman code is built from the frequencies of all token ids, which must be below
    ``ID_LIMIT``. Each file holds up to about ``shard_tokens`` tokens, and documents are never split
    across files. Rows with a null id are dropped, null tokens are treated as empty, and rows with
    duplicate ids are all kept, ordered by content. Empty input produces an empty store.
    """
    spark = documents.sparkSession
    tokens = F.coalesce(column(tokens_column), F.lit(b""))
    tokens_df = documents.filter(column(id_column).isNotNull()).select(
        column(id_column).cast("bigint").alias("doc_id"),
        (F.length(tokens) / TOKEN_DTYPE.itemsize).cast("bigint").alias("n_tokens"),
        tokens.alias("tokens"),
    )
    tokens_df = staged(tokens_df, compression="zstd")
    counts = _count_ids(tokens_df)
    code = HuffmanCode(compute_code_lengths(counts, max_code_bits), block_tokens)

    target_shards = max(
        get_shuffle_partitions(spark), math.ceil(counts.sum() / shard_tokens)
    )
    shard_ranges = IdRanges.even(tokens_df, "doc_id", target_shards)
    tokens_df = tokens_df.withColumn("shard", shard_ranges.number_of(F.col("doc_id")))
    shard_sizes = dict(tokens_df.groupBy("shard").sum("n_tokens").collect())
    shard_starts = lengths_to_offsets(
        [shard_sizes.get(shard, 0) for shard in range(len(shard_ranges.ends))]
    )

    schema = "checkpoints array<long>, payload binary"
    encoded_df = tokens_df.withColumn(
        "coded", map_texts(F.col("tokens"), schema, partial(_encode, code))
    )
    encoded_df = encoded_df.select("shard", "doc_id", "n_tokens", "coded.*")
    shard_window = Window.partitionBy("shard").orderBy("doc_id", "n_tokens", "payload")
    end = F.sum("n_tokens").over(shard_window.rowsBetween(Window.unboundedPreceding, 0))
    start = F.get(F.lit(shard_starts), "shard") + end - F.col("n_tokens")
    sharded_df = encoded_df.repartitionById(len(shard_ranges.ends), "shard").select(
        "doc_id", start.alias("start"), "n_tokens", "checkpoints", "payload"
    )
    sharded_df.write.parquet(files.join_path(folder, "shards"))

    # Write the code table last, so its presence marks the store as complete.
    header = {
        "lengths": F.lit(code.lengths.tobytes()),
        "block_tokens": F.lit(block_tokens),
    }
    header_df = spark.range(0, 1, numPartitions=1).withColumns(header).drop("id")
    header_df.write.parquet(files.join_path(folder, "code"))


def read_huffman_code(spark: SparkSession, folder: str) -> HuffmanCode:
    header = spark.read.parquet(files.join_path(folder, "code")).first()
    return HuffmanCode(
        np.frombuffer(header["lengths"], np.uint8), header["block_tokens"]
    )


def read_tokens(
    spark: SparkSession, folder: str, doc_ids: tuple[int, int] | None = None
) -> DataFrame:
    """Read a store's ``doc_id``, ``start``, ``n_tokens`` and ``tokens``, exactly as written.

    If ``doc_ids`` gives an inclusive (min, max) range, only files containing those ids are decoded.
    """
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(files.join_path(folder, "shards"))
    if doc_ids is not None:
        shards = shards.filter(F.col("doc_id").between(*doc_ids))
    decode = partial(_decode_batches, read_huffman_code(spark, folder))
    return shards.mapInArrow(
        decode, "doc_id long, start long, n_tokens long, tokens binary"
    )


def _count_ids(tokens_df: DataFrame) -> np.ndarray:
    partial_counts = tokens_df.select("tokens").mapInArrow(
        _count_ids_in_partition, "id long, n long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    ids = totals["id"].to_numpy()
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = totals["n"].to_numpy()
    return counts


def _count_ids_in_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(ID_LIMIT, np.int64)
    for batch in batches:
        for chunk in iter_chunk_slices(batch["tokens"]):
            ids = flatten_bytes(batch["tokens"][chunk])[0].view(TOKEN_DTYPE)
            if ids.max(initial=0) >= ID_LIMIT:
                raise ValueError(f"Token id {ids.max()} is not below {ID_LIMIT}")
            chunk_counts = np.bincount(ids)
            counts[: len(chunk_counts)] += chunk_counts
    seen_ids = np.flatnonzero(counts)
    yield pa.record_batch({"id": seen_ids, "n": counts[seen_ids]})


def _encode(code: HuffmanCode, tokens: pa.Array) -> Fields:
    data, offsets = flatten_bytes(tokens)
    token_counts = np.diff(offsets) // TOKEN_DTYPE.itemsize
    payload, byte_offsets, checkpoints, block_offsets = code.encode(
        data.view(TOKEN_DTYPE), token_counts
    )
    return {
        "checkpoints": to_list_array(checkpoints, block_offsets),
        "payload": to_binary_array(payload, byte_offsets),
    }


def _decode_batches(
    code: HuffmanCode, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["payload"]):
            rows = batch[chunk]
            token_counts = rows["n_tokens"].to_numpy()
            checkpoints = rows["checkpoints"].flatten().to_numpy()
            ids = code.decode(
                *flatten_bytes(rows["payload"]), checkpoints, token_counts
            )
            tokens = to_binary_array(
                ids.astype(TOKEN_DTYPE, copy=False), lengths_to_offsets(token_counts)
            )
            yield rows.select(["doc_id", "start", "n_tokens"]).append_column(
                "tokens", tokens
            )
