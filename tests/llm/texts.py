"""Synthetic test documents and the edge cases that every text operator must handle."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.rows import table

SYLLABLES = {
    "north": "th er an on re ed nd ha at en es".split(),
    "south": "os ar ci ón ad ue ra ll ez ña mi".split(),
    "east": "ко ва ни ст ро ль ен да то ми же".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "1234 !?",
    "日本語 🙂 é ß İ",
    "a\\b\x00c\r\n",
    "  two  spaces  ",
]


def words(num_words: int, seed: int, language: str = "north") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int, language: str = "north") -> str:
    return " ".join(words(num_words, seed, language))


# Exceeds the chunk size that tasks use to process text.
LONG_TEXT = generate_text(110_000, seed=-1)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, "doc_id long, text string", enumerate(texts))


def collect_by_id(df: DataFrame, column: str) -> list:
    """Collect one column of a small DataFrame, ordered by doc_id."""
    return [
        value
        for _, value in sorted(
            df.select("doc_id", column).collect(), key=lambda r: r[0]
        )
    ]


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
