"""From raw documents to training sequences: filter, de-duplicate, mask, mix and encode.

Each stage takes the SparkSession, the previous stage's output, and the input table directory. All
but the last return the ``documents`` columns and pass any extra columns through unchanged. Every
stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.llm.columns import text_or_empty
from roomtally.llm.language import filter_by_language, fit_language_profiles
from roomtally.llm.mixing import mix_sources
from roomtally.llm.near_duplicates import drop_near_duplicates
from roomtally.llm.pieces import PieceModel
from roomtally.llm.pii import mask_pii
from roomtally.llm.pii_examples import generate_synthetic_examples
from roomtally.llm.pii_tagger import fit_tagger
from roomtally.llm.queries import PIECE_MODEL, SOURCE_WEIGHTS
from roomtally.llm.segmentation import sample_segmentations
from roomtally.llm.tokenizing import get_tokenizer_path
from roomtally.scratch import released_afterwards
from roomtally.session import create_session
from roomtally.sources.tables import Warehouse, get_table_sizes


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the corpus.

    Language profiles are fitted on rows with a ``lang`` label and applied to all rows.
    """
    return filter_by_language(docs, fit_language_profiles(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the smallest id per cluster.

    Rows with no id or no words never match another row. Repeated rows with the same id are
    deduplicated to one.
    """
    return drop_near_duplicates(docs)


def mask_private_details(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and adjust ``n_chars`` by the change in text length.

    No rows are dropped, and rows with no detected PII are unchanged.
    """
    text_length = F.length(text_or_empty("text"))
    offset_df = docs.withColumn("n_chars", F.col("n_chars") - text_length)
    masked_df = mask_pii(offset_df, fit_tagger(generate_synthetic_examples(spark)))
    return masked_df.withColumn("n_chars", F.col("n_chars") + text_length)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight into shuffled shards, one row per draw, preserving ids.

    A null source is treated as a separate source. Rows with no id or no words are never sampled.
    """
    return mix_sources(docs, SOURCE_WEIGHTS).arrange(docs)


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample subword segmentations per row; null or empty text yields one empty segmentation."""
    return sample_segmentations(docs, PieceModel(get_tokenizer_path(PIECE_MODEL)))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("pii", mask_private_details),
    ("mixing", mix_to_weights),
    ("sentencepiece", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str, target: Warehouse | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each output as Parquet for the next stage to read.

    Outputs are named after their stage and written to ``target``, or to shared scratch space by
    default. Leading stages whose tables already exist are skipped, so an interrupted job resumes.
    """
    target = target or Warehouse.temporary(spark)
    docs = Warehouse(spark, sf_dir).read("documents")
    is_up_to_date = True
    for name, stage in STAGES:
        is_up_to_date = is_up_to_date and target.exists(name)
        if not is_up_to_date:
            with released_afterwards():
                target.load(name, stage(spark, docs, sf_dir))
        docs = target.read(name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="the folder that holds documents.parquet")
    parser.add_argument("target", help="the folder for each stage's table")
    args = parser.parse_args()
    target = Warehouse(create_session(), args.target)
    run(target.spark, args.source, target)
    get_table_sizes(target).show(truncate=False)


if __name__ == "__main__":
    main()
