"""SentencePiece segmentation sampling (for subword regularisation) and decoding."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomtally.llm.arrays import iter_chunk_slices, to_list_array, lengths_to_offsets
from roomtally.llm.columns import column, text_or_empty
from roomtally.llm.lattice import SegmentationSearch
from roomtally.llm.pieces import PieceModel

_SAMPLE_SCHEMA = "sample int, ids array<int>, log_probability double, log_inclusion double, exact boolean"


def sample_segmentations(
    documents: DataFrame,
    model: PieceModel,
    count: int = 2,
    alpha: float = 0.2,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Sample ``count`` distinct segmentations of each full text, without replacement.

    A segmentation's probability is proportional to the product of its piece probabilities raised
    to ``alpha``: 0 is uniform, and high values converge on the best. Returns one row per sample:

    - ``doc_id``, and ``sample``, the 1-based index in sampling order;
    - the piece ``ids`` and their ``log_probability``;
    - ``log_inclusion``: weighting samples by ``exp(log_probability - log_inclusion)`` gives
      unbiased estimates over all segmentations;
    - ``exact``: whether the ids decode back to the original text.

    Sampling is deterministic given ``seed``, the id and the text, so duplicate rows and task
    retries agree; a null id is a valid key. A text with fewer than ``count`` segmentations returns
    all of them, and a null or empty text returns one row with no ids. Other columns are ignored,
    no shuffle is required, and empty input produces an empty result.
    """
    if count < 1 or alpha < 0:
        raise ValueError("count must be positive and alpha must not be negative")
    seeded_df = documents.select(
        column(id_column).alias("doc_id"),
        F.xxhash64(F.lit(seed), column(id_column)).alias("seed"),
        text_or_empty(text_column).alias("text"),
    )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"]):
                yield from _sample_chunk(batch[chunk_slice], model, count, alpha)

    return seeded_df.mapInArrow(
        sample_partition,
        StructType([seeded_df.schema[0], *StructType.fromDDL(_SAMPLE_SCHEMA)]),
    )


def decode_pieces(
    df: DataFrame, model: PieceModel, ids_column: str = "ids"
) -> DataFrame:
    """Decode each array of piece ids into a ``decoded`` text column; null arrays decode to null.

    Control pieces decode to empty strings. Null or out-of-vocabulary ids map to the unknown piece,
    and invalid UTF-8 bytes become replacement characters.
    """

    def decode(id_arrays: pa.Array) -> pa.Array:
        ids = id_arrays.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(model.sizes)), ids, model.unknown_id)
        bounds = lengths_to_offsets(
            pc.list_value_length(id_arrays).fill_null(0).to_numpy()
        )
        texts = [
            data.decode(errors="replace")
            for data in model.decode(ids, bounds).to_pylist()
        ]
        return pa.array(
            texts, pa.string(), mask=id_arrays.is_null().to_numpy(zero_copy_only=False)
        )

    return df.withColumn("decoded", F.arrow_udf(decode, "string")(column(ids_column)))


def _sample_chunk(
    chunk: pa.RecordBatch, model: PieceModel, count: int, alpha: float
) -> Iterator[pa.RecordBatch]:
    search = SegmentationSearch(
        model, chunk["text"], chunk["seed"].to_numpy().view(np.uint64), count, alpha
    )
    samples = [search.next_draw() for _ in range(count)]
    for sample_number, sample in enumerate(samples, start=1):
        columns = {
            "doc_id": chunk["doc_id"],
            "sample": np.full(len(chunk), sample_number, np.int32),
            "ids": to_list_array(sample.ids.astype(np.int32), sample.bounds),
            "log_probability": sample.log_probability,
            "log_inclusion": search.log_inclusion(sample),
            "exact": pc.equal(
                model.decode(sample.ids, sample.bounds), chunk["text"].cast(pa.binary())
            ),
        }
        yield pa.record_batch(columns).filter(sample.exists)
