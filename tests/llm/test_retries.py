"""Tests that results are unaffected by task retries and input partitioning."""

import pytest
from pyspark import TaskContext

from roomtally.llm.language import identify_language, fit_language_profiles
from roomtally.llm.mixing import mix_sources
from roomtally.llm.near_duplicates import group_near_duplicates
from roomtally.llm.queries import BYTE_TOKENIZER
from roomtally.llm.token_files import read_tokens, write_tokens
from roomtally.llm.tokenizing import tokenize, get_tokenizer_path
from roomtally.scratch import create_scratch_dir
from tests.comparison import collect_sorted_tuples
from tests.llm.texts import SYLLABLES, generate_text
from tests.rows import table


def _identify_languages(rows):
    return identify_language(
        rows, fit_language_profiles(rows, language_column="source")
    )


def _sample_sources(rows):
    return mix_sources(rows, (1, 2, 3), block_words=50, shard_blocks=4).draws


def _round_trip_tokens(rows):
    store_dir = create_scratch_dir(rows.sparkSession, "tokens")
    write_tokens(tokenize(rows, get_tokenizer_path(BYTE_TOKENIZER), 2), store_dir)
    return read_tokens(rows.sparkSession, store_dir)


@pytest.mark.parametrize(
    "operator",
    [_identify_languages, _sample_sources, _round_trip_tokens, group_near_duplicates],
)
def test_retry_after_mid_task_failure_gives_same_result(spark, operator):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch[: len(batch) // 2]
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("This failure is made up for the test")
            yield batch[len(batch) // 2 :]

    sources = list(SYLLABLES) * 20
    rows = [
        (i, generate_text(60 + i // 30, i % 15, source), source)
        for i, source in enumerate(sources)
    ]
    baseline_df = table(spark, "doc_id long, text string, source string", rows)
    flaky_df = baseline_df.repartition(3).mapInArrow(
        fail_first_attempt, baseline_df.schema
    )
    assert collect_sorted_tuples(operator(flaky_df)) == collect_sorted_tuples(
        operator(baseline_df)
    )
