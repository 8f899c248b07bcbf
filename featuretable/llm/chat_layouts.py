"""Normalize JSON records from various chat and instruction layouts into canonical turns.

Each record's set of nested field paths is hashed into a schema fingerprint. The fingerprint selects a declarative
layout that specifies the paths of the roles and texts, which are then extracted with Spark's JSON functions.
"""

import hashlib
import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import getitem

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuretable.functions.expressions import quoted
from featuretable.llm.arrays import ROW_OVERHEAD_BYTES, sizes_to_offsets
from featuretable.llm.tasks import (
    Batches,
    map_batches,
    map_texts,
    sanitize_text,
    make_temp_column_name,
    with_struct_fields,
)
from featuretable.runtime import broadcast_if_small

BLOCK_BYTES = 2**20

Getter = Callable[..., Column]

# By default, Spark's JSON parser rejects strings over 20 million characters, long numbers and deep nesting.
_UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)

_LAYOUT_MATCH_TYPE = pa.struct(
    {"fingerprint": pa.string(), "paths": pa.list_(pa.string()), "layout": pa.string()}
)


def _get_from_variant(value: Column, path: str, is_list: bool = False) -> Column:
    """Extract the string or array at ``path``. An empty path returns the value itself, or null if it is an object."""
    if not path:
        return F.when(
            ~F.schema_of_variant(value).startswith("OBJECT"), value.cast("string")
        )
    return F.try_variant_get(
        value, f"$.{path}", "array<variant>" if is_list else "string"
    )


def _get_from_json_string(value: Column, path: str, is_list: bool = False) -> Column:
    """Like :func:`_get_from_variant`, but for a JSON string. Reparses the string each time, but has no size limit."""
    if not path:
        return F.when(F.json_object_keys(value).isNull(), value)
    segments = [
        name or int(index) for index, name in re.findall(r"\[(\d+)\]|([^.\[]+)", path)
    ]
    schema = "array<string>" if is_list else "string"
    for segment in reversed(segments):
        schema = (
            f"array<{schema}>"
            if isinstance(segment, int)
            else f"struct<{quoted(segment)}: {schema}>"
        )
    return reduce(
        getitem, segments, F.from_json(value, schema, _UNLIMITED_JSON_OPTIONS)
    )


def _turn(role: Column, text: Column) -> Column:
    return F.struct(
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )


@dataclass(frozen=True)
class MessageListSpec:
    """Maps each element of the list at ``path`` to a turn. A text given as a list of parts is concatenated."""

    path: str
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def required_paths(self) -> set[str]:
        """The field paths a record must have to match this layout."""
        return {f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"}

    def turns(self, record: Column, getter: Getter) -> Column:
        """Extract the record's turns using ``getter``. Return null if any message lacks the role or text field."""
        messages = getter(record, self.path, is_list=True)
        turns = F.transform(messages, lambda message: self._turn(message, getter))
        return F.when(
            F.forall(messages, lambda message: self._fits(message, getter)), turns
        )

    def _fits(self, message: Column, getter: Getter) -> Column:
        field_names = F.json_object_keys(message.cast("string"))
        has_field = [
            getter(message, name).isNotNull() | F.array_contains(field_names, name)
            for name in (self.role, self.text)
        ]
        return has_field[0] & has_field[1]

    def _turn(self, message: Column, getter: Getter) -> Column:
        role = raw_role = getter(message, self.role)
        for alias, canonical in self.role_names.items():
            role = F.when(raw_role == alias, canonical).otherwise(role)
        parts = getter(message, self.text, is_list=True)
        texts = F.transform(
            parts, lambda part: F.coalesce(getter(part, ""), getter(part, "text"))
        )
        return _turn(
            role, F.coalesce(F.array_join(texts, ""), getter(message, self.text))
        )


@dataclass(frozen=True)
class TurnFieldSpec:
    """Maps the text at ``path`` to one turn.

    Any text at ``appendix`` is appended after a blank line. If ``optional`` is set, the field may be absent.
    """

    role: str
    path: str
    appendix: str | None = None
    optional: bool = False

    @property
    def required_paths(self) -> set[str]:
        """The field paths a record must have to match this layout."""
        return set() if self.optional else {self.path}

    def turns(self, record: Column, getter: Getter) -> Column:
        """Extract an array of zero or one turns from the record using ``getter``."""
        text = main_text = getter(record, self.path)
        if self.appendix:
            text = F.concat_ws(
                "\n\n", main_text, F.nullif(getter(record, self.appendix), F.lit(""))
            )
        is_present = main_text.isNotNull() | F.lit(not self.optional)
        return F.slice(
            F.array(_turn(F.lit(self.role), text)), 1, is_present.cast("int")
        )


Layout = Sequence[MessageListSpec | TurnFieldSpec]

_SYSTEM_FIELD = TurnFieldSpec("system", "system", optional=True)

# Field and role names used by common open chat and instruction datasets.
LAYOUTS: dict[str, Layout] = {
    "messages": (_SYSTEM_FIELD, MessageListSpec("messages", "role", "content")),
    "dialogue": (
        _SYSTEM_FIELD,
        MessageListSpec(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ),
    "request_log": (
        MessageListSpec("request.messages", "role", "content"),
        TurnFieldSpec("assistant", "response.content"),
    ),
    "instruction": (
        _SYSTEM_FIELD,
        TurnFieldSpec("user", "instruction", appendix="input"),
        TurnFieldSpec("assistant", "output"),
    ),
    "instruction_context": (
        _SYSTEM_FIELD,
        TurnFieldSpec("user", "instruction", appendix="context"),
        TurnFieldSpec("assistant", "response"),
    ),
    "completion": (
        _SYSTEM_FIELD,
        TurnFieldSpec("user", "prompt"),
        TurnFieldSpec("assistant", "completion"),
    ),
    "question": (
        _SYSTEM_FIELD,
        TurnFieldSpec("user", "question"),
        TurnFieldSpec("assistant", "answer"),
    ),
}


def _iter_field_paths(value: object, path: str) -> Iterator[str]:
    if isinstance(value, dict):
        for name, item in value.items():
            child_path = f"{path}.{name}" if path else name
            yield child_path
            yield from _iter_field_paths(item, child_path)
    elif isinstance(value, list):
        for item in value:
            yield from _iter_field_paths(item, f"{path}[]")


def field_paths(record: str) -> list[str]:
    """Return a JSON record's sorted field paths, such as ``messages[].role``, or an empty list for invalid JSON."""
    try:
        return sorted(
            path.encode(errors="replace").decode()
            for path in set(_iter_field_paths(json.loads(record), ""))
        )
    except (ValueError, RecursionError):
        return []


def _detect_layout(col_name: str, layouts: Mapping[str, Layout]) -> Column:
    """Return a struct of each record's schema fingerprint, field paths and matching layout."""
    required_paths = {
        layout: set().union(*(spec.required_paths for spec in specs))
        for layout, specs in layouts.items()
    }
    layouts_by_specificity = sorted(
        required_paths, key=lambda layout: -len(required_paths[layout])
    )

    def match_layouts(records: pa.Array) -> pa.Array:
        layout_cache, matches = {}, []
        for paths in map(field_paths, records.to_pylist()):
            fingerprint = hashlib.blake2b(
                json.dumps(paths).encode(), digest_size=16
            ).hexdigest()
            if fingerprint not in layout_cache:
                candidates = (
                    layout
                    for layout in layouts_by_specificity
                    if required_paths[layout].issubset(paths)
                )
                layout_cache[fingerprint] = next(candidates, None)
            matches.append((fingerprint, paths, layout_cache[fingerprint]))
        return pa.array(matches, _LAYOUT_MATCH_TYPE)

    return map_texts(
        col_name,
        match_layouts,
        "fingerprint string, paths array<string>, layout string",
    )


def normalize_turns(
    records_df: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Add ``fingerprint``, ``paths``, ``layout`` and ``turns`` (role and text) columns for each JSON ``record``.

    If several layouts match, the one with the most required paths is used, with ties broken by declaration order.
    Extra fields are ignored, and a null role or text becomes an empty string.

    A record is kept with null ``turns`` if it is null, is invalid JSON, matches no layout, has an empty message list
    (so no layout can be detected), or contains a message in a different layout. Records that Spark's variant type
    cannot hold fall back to slower string parsing, which raises an error if it also fails.

    Rows are processed independently. Existing columns with the four output names are overwritten.
    """

    def extract_turns(record: Column, getter: Getter) -> Column:
        turns_per_layout = (
            F.when(
                F.col("layout") == name,
                F.concat(*(spec.turns(record, getter) for spec in specs)),
            )
            for name, specs in layouts.items()
        )
        return F.coalesce(*turns_per_layout)

    variant_col = make_temp_column_name(records_df)
    parsed_df = with_struct_fields(
        records_df, _detect_layout("record", layouts)
    ).withColumn(variant_col, F.try_parse_json("record"))
    fields = F.from_json(
        sanitize_text("record"),
        "map<string, string>",
        _UNLIMITED_JSON_OPTIONS | {"mode": "FAILFAST"},
    )
    turns = (
        F.when(F.isnull("layout"), None)
        .when(
            F.isnotnull(variant_col),
            extract_turns(F.col(variant_col), _get_from_variant),
        )
        .when(
            fields.isNotNull(),
            extract_turns(sanitize_text("record"), _get_from_json_string),
        )
    )
    return parsed_df.withColumn("turns", turns).drop(variant_col)


def summarize_layouts(normalized_df: DataFrame) -> DataFrame:
    """Count total ``records`` and ``unconverted`` records per fingerprint to show which layouts are still missing."""
    counts = F.count("*").alias("records"), F.count_if(F.isnull("turns")).alias(
        "unconverted"
    )
    return normalized_df.groupBy("fingerprint", "paths", "layout").agg(*counts)


def _collect_sorted_turns(df: DataFrame, *keys: str) -> DataFrame:
    sortable_turn = F.struct(
        F.isnull("turn"),
        "turn",
        _turn(sanitize_text("role"), sanitize_text("text")).alias("content"),
    )
    return df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(sortable_turn))["content"].alias("turns")
    )


def collect_turns(df: DataFrame) -> DataFrame:
    """Aggregate rows of ``turn``, ``role`` and ``text`` into one row of canonical ``turns`` per ``conv_id``.

    Null turn numbers sort last, ties are broken by role and text, and duplicates are kept. A null role or text becomes
    an empty string, and rows with a null ``conv_id`` form one conversation. Each conversation becomes a single training
    text, so it must fit in one column value; use :func:`collect_turn_blocks` for conversations of any length.
    """
    return _collect_sorted_turns(df, "conv_id")


def collect_turn_blocks(df: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Like :func:`collect_turns`, but split conversations into blocks of whole turns of up to about ``block_bytes``.

    Returns rows of ``conv_id``, ``block`` and ``turns``. Ordering by ``block`` reconstructs the conversation; ``block``
    is null if it was not split. Long conversations are spread across tasks, so block boundaries can vary between runs.
    """

    def assign_block_ids(batches: Batches) -> Batches:
        first_block_id = TaskContext.get().partitionId() << 32
        byte_offset = 0
        for batch in batches:
            offsets = byte_offset + sizes_to_offsets(batch["bytes"].to_numpy())
            byte_offset = offsets[-1]
            yield batch.append_column(
                "block", pa.array(first_block_id + offsets[:-1] // block_bytes)
            )

    turns_df = df.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    sized_df = turns_df.withColumn(
        "bytes",
        F.octet_length("text").cast("long")
        + F.octet_length("role")
        + ROW_OVERHEAD_BYTES,
    )
    totals_df = sized_df.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.sum("bytes").alias("total")
    )
    long_ids_df = broadcast_if_small(
        totals_df.filter(F.col("total") > block_bytes).select("long_id")
    )
    short_df, long_df = (
        sized_df.join(long_ids_df, F.expr("conv_id <=> long_id"), how)
        for how in ("anti", "semi")
    )

    # Range partitioning collects a sample of the keys on the driver, so partition on only a prefix of the text.
    sort_keys = "conv_id", F.asc_nulls_last("turn"), "role"
    sorted_df = long_df.repartitionByRange(
        *sort_keys, F.substring("text", 1, 256)
    ).sortWithinPartitions(*sort_keys, "text")
    blocks_df = map_batches(
        sorted_df,
        assign_block_ids,
        sorted_df.withColumn("block", F.col("bytes")).schema,
    )
    return _collect_sorted_turns(blocks_df, "conv_id", "block").unionByName(
        collect_turns(short_df), allowMissingColumns=True
    )
