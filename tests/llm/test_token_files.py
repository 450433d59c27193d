"""Tests for tokenizer parity, optimal Huffman coding and token store round trips."""

import random
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roomtally.llm.huffman import HuffmanCode, compute_code_lengths
from roomtally.llm.queries import BYTE_TOKENIZER
from roomtally.llm.token_files import read_huffman_code, read_tokens, write_tokens
from roomtally.llm.tokenizing import TOKEN_DTYPE, tokenize, get_tokenizer_path
from tests.comparison import collect_sorted_tuples
from tests.llm.texts import LONG_TEXT, EDGE_CASE_TEXTS, collect_by_id, documents
from tests.rows import table


def _make_tokens_df(spark, rows):
    packed = [
        (doc_id, None if ids is None else np.array(ids, TOKEN_DTYPE).tobytes())
        for doc_id, ids in rows
    ]
    return table(spark, "doc_id long, tokens binary", packed)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_reference_encoding_of_full_text(spark, name):
    rng = random.Random(0)
    fragments = [*"  \n\n\t  \x1c.,!?'aB7é日🙂²", "'s", "'ll", "the", "<|endoftext|>"]
    fragments += [*"\r\x85\u1680\u2028\u3000ÿя"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(15))) for _ in range(3000)]
    texts += [*EDGE_CASE_TEXTS, LONG_TEXT]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    actual = collect_by_id(
        tokenize(documents(spark, texts), get_tokenizer_path(name), end_id=2), "tokens"
    )
    for text, tokens in zip(texts, actual, strict=True):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(tokens, TOKEN_DTYPE).tolist() == [*expected, 2], text


@pytest.mark.parametrize("limit", [3, 4, 5])
def test_code_lengths_are_optimal_within_limit(limit):
    counts = np.array([1, 1, 2, 5, 13, 40])
    candidates = np.array(list(product(range(1, limit + 1), repeat=len(counts))))
    min_cost = (candidates[(0.5**candidates).sum(axis=1) <= 1] @ counts).min()
    lengths = compute_code_lengths(counts, limit)
    assert (
        lengths @ counts == min_cost
        and lengths.max() <= limit
        and (0.5**lengths).sum() == 1
    )


def test_codes_are_canonical_and_block_decodes_independently_from_checkpoint():
    code = HuffmanCode(np.array([2, 1, 0, 3, 3]), block_tokens=2)
    data, offsets, checkpoints, _ = code.encode(
        np.array([1, 0, 3, 4, 1]), np.array([5])
    )
    assert data[: offsets[-1]].tolist() == [0b0_10_110_11, 0b1_0_000000]
    assert checkpoints.tolist() == [0, 3, 9]
    assert code.decode(data, offsets, checkpoints[1:2], np.array([2])).tolist() == [
        3,
        4,
    ]


def test_rejects_too_many_ids_for_code_length_limit():
    with pytest.raises(ValueError, match="9 ids"):
        compute_code_lengths(np.ones(9, int), 3)


def test_token_store_is_sorted_compressed_and_lossless(spark, tmp_path):
    rng = np.random.default_rng(0)
    store_dir = str(tmp_path)
    sizes = [0, 1, 15, 16, 17, 200_000, *rng.integers(300, size=200)]
    rows = [(7 * i - 50, rng.zipf(1.3, size) % 70_000) for i, size in enumerate(sizes)]
    tokens_df = _make_tokens_df(spark, rows[::-1])
    write_tokens(
        tokens_df, store_dir, max_code_bits=15, block_tokens=16, shard_tokens=40_000
    )

    stored_df = read_tokens(spark, store_dir)
    assert collect_sorted_tuples(
        stored_df, "doc_id", "tokens"
    ) == collect_sorted_tuples(tokens_df)
    assert collect_by_id(stored_df, "start") == list(accumulate(sizes[:-1], initial=0))
    assert collect_sorted_tuples(
        read_tokens(spark, store_dir, doc_ids=(-43, -36)), "n_tokens"
    ) == [(1,), (15,)]
    shards = [
        pq.read_table(path) for path in sorted(Path(store_dir, "shards").glob("part-*"))
    ]
    assert [
        doc_id for shard in shards for doc_id in shard["doc_id"].to_pylist()
    ] == sorted(dict(rows))
    assert len(shards) > 3 and sum(shard["payload"].nbytes for shard in shards) < sum(
        sizes
    )
    assert read_huffman_code(spark, store_dir).width == 15


def test_write_handles_nulls_duplicates_and_single_token_id_and_rejects_overwrite(
    spark, tmp_path
):
    tokens_df = _make_tokens_df(spark, [(1, [5]), (1, [5]), (None, [5]), (0, None)])
    write_tokens(
        tokens_df.withColumns({"shard": F.lit("s"), "start": F.lit(9)}), str(tmp_path)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(tokens_df, str(tmp_path))
    actual = collect_sorted_tuples(
        read_tokens(spark, str(tmp_path)), "doc_id", "start", "n_tokens"
    )
    assert actual == [(0, 0, 0), (1, 0, 1), (1, 1, 1)]


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_tokens(
        tokenize(documents(spark, []), get_tokenizer_path(BYTE_TOKENIZER), 2),
        str(tmp_path),
    )
    assert read_tokens(spark, str(tmp_path)).isEmpty()
