"""Render canonical turns as training text with a loss mask, using a losslessly reversible chat template."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuretable.llm.arrays import make_list_array, sizes_to_offsets, make_struct_array
from featuretable.llm.tasks import map_column, make_temp_column_name

_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``turn_start``, role, ``text_start``, text, ``turn_end`` and a newline.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of each
    marker. This prevents content from injecting a turn and ensures that a tokenizer never finds a marker inside it.
    """

    turn_start: str = "<turn>"
    text_start: str = "<text>"
    turn_end: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        markers = self._markers
        first_chars = {marker[:1] for marker in markers}
        other_chars = set("".join(marker[1:] for marker in markers))
        has_prefix_conflict = sum(
            marker.startswith(prefix) for marker in markers for prefix in markers
        ) > len(markers)
        if (
            min(map(len, markers)) < 2
            or has_prefix_conflict
            or first_chars & (other_chars | {"\n"})
            or _ESCAPE in first_chars | other_chars
        ):
            raise ValueError(
                "Markers need two or more characters and no backslash. None may begin another, and their first "
                "characters may be neither line breaks nor used inside a marker."
            )

    @property
    def _markers(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end

    def escape(self, text: Column) -> Column:
        """Escape backslashes and markers in the text."""
        for token in (_ESCAPE, *self._markers):
            text = F.replace(text, F.lit(token), F.lit(token[0] + _ESCAPE + token[1:]))
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, turn: Column) -> Column:
        """Render a turn as a struct of ``head``, ``body``, ``tail`` and ``is_trained`` (the body's loss mask flag)."""
        return F.struct(
            F.concat(
                F.lit(self.turn_start),
                self.escape(turn["role"]),
                F.lit(self.text_start),
            ).alias("head"),
            self.escape(turn["text"]).alias("body"),
            F.lit(self.turn_end + "\n").alias("tail"),
            turn["role"].isin(*self.trained_roles).alias("is_trained"),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation back into turns."""

        def parse_turn(rendered: Column) -> Column:
            role, text = (
                F.substring_index(rendered, self.text_start, side) for side in (1, -1)
            )
            role = F.substr(role, F.lit(len(self.turn_start) + 1))
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        rendered_turns = F.split(formatted, re.escape(self.turn_end + "\n"))
        return F.transform(F.array_remove(rendered_turns, ""), parse_turn)


def _compute_loss_spans(turn_sizes: pa.ListArray) -> pa.Array:
    """Compute the spans of each conversation's trained bodies from the head, body and tail lengths of its turns."""
    head_len, body_len, tail_len, is_trained = (
        field.to_numpy(zero_copy_only=False) for field in turn_sizes.flatten().flatten()
    )
    turn_counts = turn_sizes.value_lengths().fill_null(0).to_numpy()
    conv_offsets = sizes_to_offsets(turn_counts)
    turn_starts = sizes_to_offsets(head_len + body_len + tail_len)
    body_starts = (
        turn_starts[:-1]
        - np.repeat(turn_starts[conv_offsets[:-1]], turn_counts)
        + head_len
    )
    spans = make_struct_array(
        start=body_starts[is_trained], end=(body_starts + body_len)[is_trained]
    )
    return make_list_array(spans, sizes_to_offsets(is_trained)[conv_offsets])


def format_chats(
    conversations_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each row's ``turns`` as ``formatted`` text and add ``loss_spans`` covering the trained roles' texts.

    Spans are zero-based, half-open ``[start, end)`` ranges in code points and exclude markers. A null role or text is
    treated as an empty string. Empty ``turns`` give an empty string and null ``turns`` give null, both with no spans.
    Rows are processed independently. Existing columns with the two output names are overwritten.
    """

    def render_turn(turn: Column) -> Column:
        return template.render(
            F.struct(
                *(
                    F.coalesce(turn[name], F.lit("")).alias(name)
                    for name in ("role", "text")
                )
            )
        )

    def get_part_lengths(turn: Column) -> Column:
        return F.struct(
            *(F.length(turn[part]).alias(part) for part in ("head", "body", "tail")),
            turn["is_trained"]
        )

    parts_col = make_temp_column_name(conversations_df)
    rendered_df = conversations_df.withColumn(
        parts_col, F.transform("turns", render_turn)
    )
    formatted = F.array_join(
        F.transform(
            parts_col, lambda turn: F.concat(turn["head"], turn["body"], turn["tail"])
        ),
        "",
    )
    spans = map_column(
        F.transform(parts_col, get_part_lengths),
        _compute_loss_spans,
        "array<struct<start: long, end: long>>",
    )
    return rendered_df.withColumns({"formatted": formatted, "loss_spans": spans}).drop(
        parts_col
    )


def extract_loss_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the concatenated, unescaped text of the loss spans in each :func:`format_chats` output row."""

    def concat_spans(chats: pa.StructArray) -> pa.Array:
        rows = zip(*(field.to_pylist() for field in chats.flatten()))
        loss_texts = [
            "".join(text[span["start"] : span["end"]] for span in spans)
            for text, spans in rows
        ]
        return pa.array(loss_texts, pa.string())

    return template.unescape(
        map_column(F.struct("formatted", "loss_spans"), concat_spans, "string")
    )
