"""Predefined queries for the text operators. Each takes a SparkSession and a data directory."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.llm.columns import WORD_PATTERN
from roomtally.llm.forest import LshForest
from roomtally.llm.language import identify_language, fit_language_profiles
from roomtally.llm.mixing import mix_sources
from roomtally.llm.near_duplicates import group_near_duplicates
from roomtally.llm.pieces import PieceModel
from roomtally.llm.pii import PATTERN_KINDS, detect_pii
from roomtally.llm.pii_examples import generate_synthetic_examples
from roomtally.llm.pii_tagger import fit_tagger
from roomtally.llm.search import top_k_inner_products
from roomtally.llm.segmentation import sample_segmentations
from roomtally.llm.token_files import read_tokens, write_tokens
from roomtally.llm.tokenizing import tokenize, get_tokenizer_path
from roomtally.llm.toxicity import fit_severity, score_toxicity
from roomtally.scratch import create_scratch_dir
from roomtally.sources.tables import Warehouse

SOURCE_WEIGHTS = (1, 2, 3)
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise PII per document: counts and a hash of regex spans, plus all spans as a string."""

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    def count_spans(spans: Column, kind: str) -> Column:
        return F.size(F.filter(spans, lambda span: span.kind == kind)).cast("bigint")

    documents = Warehouse(spark, data_dir).read("documents")
    pii_df = detect_pii(documents, fit_tagger(generate_synthetic_examples(spark)))
    pattern_spans = F.filter("spans", lambda span: ~span.is_learnt)
    return pii_df.select(
        "doc_id",
        *(
            count_spans(pattern_spans, kind).alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every 50th vector's top 5 neighbours by inner product, quantised in steps of 1/256."""

    def quantise(value: Column) -> Column:
        return F.when(F.abs(value) < float("inf"), F.floor(256 * value.cast("double")))

    vectors = Warehouse(spark, data_dir).read("embeddings")
    vectors = vectors.withColumn("embedding", F.transform("embedding", quantise))
    return top_k_inner_products(
        vectors.filter("vec_id % 50 = 0"), vectors, 5, skip_own_id=True
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS steps FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asking.vec_id AS query_id, held.vec_id,
        list_inner_product(asking.steps, held.steps)::BIGINT AS score
    FROM vectors asking JOIN vectors held ON asking.vec_id != held.vec_id
    WHERE asking.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on all but a 20% ``held_out`` split."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = (
        Warehouse(spark, data_dir).read("documents").withColumn("held_out", held_out)
    )
    profiles = fit_language_profiles(documents.filter("NOT held_out"))
    return identify_language(documents, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count used per document, with source weights cycling through 1, 2, 3."""
    usage = mix_sources(
        Warehouse(spark, data_dir).read("documents"), SOURCE_WEIGHTS
    ).usage()
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linked by word-bigram Jaccard similarity of at least 80%."""
    documents = Warehouse(spark, data_dir).read("documents")
    return group_near_duplicates(documents, LshForest(shingle_words=2, min_percent=80))


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '{WORD_PATTERN}') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(if(len(words) = 1, words,
        [pair[1] || ' ' || pair[2] FOR pair IN list_zip(words, words[2:], true)])) AS shingle
    FROM split
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM (FROM shingles JOIN sizes USING (doc_id)) a
    JOIN (FROM shingles JOIN sizes USING (doc_id)) b USING (shingle)
    GROUP BY 1, 2, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
), reached AS (
    SELECT doc_id, doc_id AS one FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, n AS n_shingles, min(one) AS component_id, doc_id = min(one) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY 1, 2
"""


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample distinct SentencePiece segmentations of each document, with a round-trip check."""
    documents = Warehouse(spark, data_dir).read("documents")
    return sample_segmentations(documents, PieceModel(get_tokenizer_path(PIECE_MODEL)))


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document's toxicity from 0 to 3 with a model trained on binary labels."""
    documents, labels = map(Warehouse(spark, data_dir).read, ("documents", "labels"))
    scored_df = score_toxicity(
        documents, fit_severity(documents, labels, "toxic", top_grades=3)
    )
    return scored_df.select(
        "doc_id", "toxic", "toxic_probability", "grade", "expected_severity"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids, read them back, and return each document's offset, length and checksum."""
    documents = Warehouse(spark, data_dir).read("documents")
    output_dir = create_scratch_dir(spark, "tokens")
    write_tokens(
        tokenize(documents, get_tokenizer_path(BYTE_TOKENIZER), END_OF_DOCUMENT),
        output_dir,
    )
    tokens_df = read_tokens(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )
