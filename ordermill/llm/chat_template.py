"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.rows import let
from ordermill.operators.skew import lookup
from ordermill.sources.workspace import materialise


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``start``, role, ``separator``, text and ``end``.

    Roles and texts are escaped by doubling every backslash and inserting one after the first
    character of each marker and ``reserved`` string. This is lossless and prevents turn injection.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: Sequence[str] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        markers = (self.start, self.separator, self.end)
        if any(len(token) < 2 or "\\" in token for token in self._controls):
            raise ValueError(
                "control strings need two characters or more, and no backslash"
            )
        may_overlap = any(
            marker[0] in other[1:] for marker in markers for other in markers
        )
        if len(set(markers)) < 3 or may_overlap:
            raise ValueError(
                "markers must differ, and not repeat any marker's first character"
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.start, self.separator, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        control_pattern = "|".join(map(re.escape, ("\\", *self._controls)))
        return F.regexp_replace(text, f"(?s)(?={control_pattern})(.)", r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, turns: Column) -> Column:
        """Render turns as ``text`` and ``loss_spans``, the code point ranges to train on."""

        def render_turn(turn: Column) -> Column:
            header = F.concat(
                F.lit(self.start), self.escape(turn["role"]), F.lit(self.separator)
            )
            is_trained = turn["role"] == self.trained_role
            return _struct(
                head=header, body=self.escape(turn["text"]), trained=is_trained
            )

        def add_span(acc: Column, turn: Column) -> Column:
            start = acc["length"] + F.length(turn["head"])
            end = start + F.length(turn["body"])
            extended_spans = F.array_append(acc["spans"], _struct(start=start, end=end))
            spans = F.when(turn["trained"], extended_spans).otherwise(acc["spans"])
            return _struct(length=end + len(self.end), spans=spans)

        def concat_turns(rendered: Column) -> Column:
            texts = F.transform(
                rendered, lambda t: F.concat(t["head"], t["body"], F.lit(self.end))
            )
            empty_spans = F.array().cast("array<struct<start:int,end:int>>")
            spans = F.aggregate(
                rendered, _struct(length=F.lit(0), spans=empty_spans), add_span
            )["spans"]
            return _struct(text=F.concat_ws("", texts), loss_spans=spans)

        return let(F.transform(turns, render_turn), concat_turns)

    def parse(self, text: Column) -> Column:
        """Parse rendered text back into its original turns."""

        def parse_turn(rendered: Column) -> Column:
            content = F.substr(rendered, F.lit(len(self.start) + 1))
            parts = F.split(content, re.escape(self.separator))
            return _struct(role=self.unescape(parts[0]), text=self.unescape(parts[1]))

        return F.transform(
            F.array_remove(F.split(text, re.escape(self.end)), ""), parse_turn
        )

    def trained_texts(self, text: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of each loss span."""
        return F.transform(
            loss_spans,
            lambda span: self.unescape(
                text.substr(span["start"] + 1, span["end"] - span["start"])
            ),
        )


TEMPLATE = ChatTemplate()


def format_conversations(
    records_df: DataFrame,
    template: ChatTemplate = TEMPLATE,
    positions_per_part: int = 256,
) -> DataFrame:
    """Render ``(conv_id, position, turns)`` records as ``(conv_id, part, text, loss_spans)``.

    Each conversation's records are sorted by position and split into parts that cover
    ``positions_per_part`` positions, so a very large conversation is distributed across tasks.
    Concatenating the parts in order gives the full text.

    Records with a null position go last, in a null part. Ties on position are broken by role and
    text, and duplicate records are kept. A null ``conv_id`` is treated as a regular key, a
    conversation without turns renders as empty text, and other columns are ignored.
    """
    part = F.floor(F.col("position") / positions_per_part).alias("part")
    turns = F.flatten(
        F.sort_array(F.collect_list(F.struct("position", "turns")))["turns"]
    )
    parts_df = records_df.groupBy("conv_id", part).agg(turns.alias("turns"))
    rendered_df = parts_df.withColumn("rendered", template.render(F.col("turns")))
    return rendered_df.select("conv_id", "part", "rendered.*")


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = TEMPLATE
) -> DataFrame:
    """Return one audit row per formatted conversation, using only its text and loss mask.

    ``turns_sha256`` hashes every role and text, each followed by a newline, and ``loss_sha256``
    hashes the concatenated loss span texts. Partial SHA-256 digests cannot be merged, so a
    multi-part conversation must fit in one row. Single-part conversations with a non-null id are
    hashed before the shuffle.
    """
    text = F.col("text")
    part_counts_df = formatted_df.groupBy("conv_id").agg(F.count("*").alias("n_parts"))
    joined_df = lookup(
        formatted_df,
        materialise(part_counts_df.where("n_parts > 1")),
        "conv_id",
        "left",
    )
    is_single_part = F.col("conv_id").isNotNull() & F.col("n_parts").isNull()

    def hash_if_single_part(content: Column) -> Column:
        return F.when(is_single_part, F.sha2(content, 256)).otherwise(content)

    def finalize_digest(contents_col: str) -> Column:
        content = F.concat_ws("", contents_col)
        return F.when(is_single_part, content).otherwise(F.sha2(content, 256))

    def summarize_turns(turns: Column) -> Column:
        lines = F.transform(
            turns, lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
        )
        return _struct(
            size=F.size(turns), content=hash_if_single_part(F.concat_ws("", lines))
        )

    def summarize_loss_text(loss_text: Column) -> Column:
        return _struct(size=F.length(loss_text), content=hash_if_single_part(loss_text))

    def sum_sizes(sizes_col: str) -> Column:
        return F.aggregate(
            sizes_col, F.lit(0).cast("long"), lambda total, size: total + size
        )

    part_summary = _struct(
        is_last=F.col("part").isNull(),
        part=F.col("part"),
        turns=let(template.parse(text), summarize_turns),
        trained=let(
            F.concat_ws("", template.trained_texts(text, F.col("loss_spans"))),
            summarize_loss_text,
        ),
    )
    conversations_df = joined_df.groupBy("conv_id", "n_parts").agg(
        F.sort_array(F.collect_list(part_summary)).alias("parts"),
        F.sum(F.length(text)).alias("formatted_chars"),
    )
    return conversations_df.select(
        "conv_id",
        sum_sizes("parts.turns.size").alias("n_turns"),
        finalize_digest("parts.turns.content").alias("turns_sha256"),
        sum_sizes("parts.trained.size").alias("loss_chars"),
        finalize_digest("parts.trained.content").alias("loss_sha256"),
        "formatted_chars",
    )


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
