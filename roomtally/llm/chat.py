"""Format conversations as training text with a loss mask, using only native Spark expressions."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.llm.columns import column, let, text_or_empty
from roomtally.operators.joins import Lookup
from roomtally.operators.ranking import with_group_row_number


@dataclass(frozen=True)
class ChatTemplate:
    """Template for a block of same-role turns, rendered as: opening, role, body, texts, closing.

    ``joint`` separates the texts of merged turns, so merging is lossless. Within a role or text,
    the four delimiters and the ``reserved`` strings are escaped with a backslash after their first
    character, and backslashes are doubled. This stops user input from injecting control strings.
    """

    opening: str = "<|turn|>"
    body: str = "<|text|>"
    joint: str = "<|more|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            if len(control) < 2 or "\\" in control or first_chars & set(control[1:]):
                raise ValueError(
                    f"{control!r} could not be told from the text around it"
                )
        if any(
            control.startswith(prefix)
            for control, prefix in permutations(self.controls, 2)
        ):
            raise ValueError("No control string may begin with another")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.opening, self.body, self.joint, self.closing, *self.reserved)

    def escape(self, text: Column) -> Column:
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def turns_in(self, formatted: Column) -> Column:
        """Parse a formatted conversation back into the ``role`` and ``text`` of each turn."""

        def parse_block(block: Column) -> Column:
            escaped_role = F.replace(
                F.substring_index(block, self.body, 1), F.lit(self.opening)
            )
            texts = F.split(
                F.substring_index(block, self.body, -1), re.escape(self.joint)
            )
            return let(
                self.unescape(escaped_role),
                lambda role: F.transform(
                    texts, lambda text: _make_turn_struct(role, self.unescape(text))
                ),
            )

        blocks = F.array_remove(F.split(formatted, re.escape(self.closing)), "")
        return F.flatten(F.transform(blocks, parse_block))

    def text_under(self, formatted: Column, spans: Column) -> Column:
        """Concatenate and unescape the text covered by a loss mask."""
        span_texts = F.transform(
            spans, lambda span: formatted.substr(span.start + 1, span.end - span.start)
        )
        return self.unescape(F.array_join(span_texts, ""))


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    part_turns: int = 2000,
    columns: Sequence[str] = ("conv_id", "turn", "role", "text"),
) -> DataFrame:
    """Format each conversation as one row of training text with its loss spans.

    The output has ``conv_id``, ``part``, ``is_cut``, ``n_blocks``, ``formatted`` and
    ``loss_spans``. Consecutive turns with the same role are merged into a block. Loss spans are
    zero-based, end-exclusive code point offsets of each text from one of the ``trained_roles``.
    A conversation with more than ``part_turns`` turns is split into multiple rows flagged
    ``is_cut``, which should be concatenated in ``part`` order.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept. Rows with a null conversation id form one conversation.
    Other columns are ignored, and empty input produces no rows.
    """
    id_column, turn_column, role_column, text_column = columns
    normalized_df = turns_df.select(
        F.struct(column(id_column).alias("conv_id")).alias("key"),
        column(turn_column).isNull().alias("is_unnumbered"),
        column(turn_column).alias("turn"),
        text_or_empty(role_column).alias("role"),
        text_or_empty(text_column).alias("text"),
    )
    sort_columns = normalized_df.columns[1:]
    sorted_turns = F.sort_array(F.collect_list(F.struct(*sort_columns))).alias("turns")
    grouped_df = (
        _split_into_parts(normalized_df, sort_columns, part_turns)
        .groupBy("key", "part", "is_cut")
        .agg(sorted_turns)
    )
    merged_df = grouped_df.withColumn(
        "blocks", _merge(F.col("turns"), template, trained_roles)
    )
    return merged_df.select(
        "key.conv_id",
        "part",
        "is_cut",
        F.size("blocks").alias("n_blocks"),
        _render_blocks(F.col("blocks"), template).alias("formatted"),
        _compute_loss_spans(F.col("blocks"), template).alias("loss_spans"),
    )


def _split_into_parts(
    df: DataFrame, sort_columns: list[str], part_turns: int
) -> DataFrame:
    """Split long conversations into parts, ranking their turns in parallel by range."""
    long_keys_df = (
        df.groupBy("key").count().filter(F.col("count") > part_turns).select("key")
    )
    lookup = Lookup(long_keys_df, ["key"], conversations=F.count("*"))
    unsplit_columns = {"part": F.lit(0), "is_cut": F.lit(False)}
    if not lookup.totals["conversations"]:
        return df.withColumns(unsplit_columns)
    ranked_df = with_group_row_number(
        lookup.join_to(df, "left_semi"), ["key"], sort_columns, "part"
    )
    split_columns = {
        "part": F.floor((F.col("part") - 1) / part_turns).cast("int"),
        "is_cut": F.lit(True),
    }
    return (
        lookup.join_to(df, "left_anti")
        .withColumns(unsplit_columns)
        .unionByName(ranked_df.withColumns(split_columns))
    )


def _merge(
    turns: Column, template: ChatTemplate, trained_roles: Sequence[str]
) -> Column:
    def append_turn(blocks: Column, turn: Column) -> Column:
        role = template.escape(turn.role)
        texts = F.array(template.escape(turn.text))
        last_block = F.try_element_at(blocks, F.lit(-1))
        extended_block = last_block.withField(
            "texts", F.concat(last_block.texts, texts)
        )
        is_trained = turn.role.isin(list(trained_roles))
        new_block = F.struct(
            role.alias("role"), is_trained.alias("is_trained"), texts.alias("texts")
        )
        merged_blocks = F.array_append(
            F.slice(blocks, 1, F.size(blocks) - 1), extended_block
        )
        return F.when(last_block.role == role, merged_blocks).otherwise(
            F.array_append(blocks, new_block)
        )

    empty_blocks = F.array().cast(
        "array<struct<role: string, is_trained: boolean, texts: array<string>>>"
    )
    return F.aggregate(turns, empty_blocks, append_turn)


def _render_blocks(blocks: Column, template: ChatTemplate) -> Column:
    def render_block(block: Column) -> Column:
        header = F.concat(F.lit(template.opening), block.role, F.lit(template.body))
        return F.concat(
            header, F.array_join(block.texts, template.joint), F.lit(template.closing)
        )

    return F.array_join(F.transform(blocks, render_block), "")


def _compute_loss_spans(blocks: Column, template: ChatTemplate) -> Column:
    delimiter_length = len(template.closing + template.opening + template.body)

    def measure_block(block: Column) -> Column:
        def measure_text(text: Column, index: Column) -> Column:
            gap = F.when(index == 0, delimiter_length + F.length(block.role))
            gap = gap.otherwise(len(template.joint)).alias("gap")
            return F.struct(
                gap, F.length(text).alias("size"), block.is_trained.alias("is_trained")
            )

        return F.transform(block.texts, measure_text)

    def accumulate_spans(acc: Column, segment: Column) -> Column:
        start = acc.end + segment.gap
        span = F.struct(start.alias("start"), (start + segment.size).alias("end"))
        spans = F.when(segment.is_trained, F.array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        return F.struct((start + segment.size).alias("end"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial_state = F.struct(
        F.lit(-len(template.closing)).alias("end"), empty_spans.alias("spans")
    )
    return F.aggregate(
        F.flatten(F.transform(blocks, measure_block)), initial_state, accumulate_spans
    ).spans


def _make_turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))
