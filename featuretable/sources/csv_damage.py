"""Detection of malformed CSV files that Spark would silently misparse.

A record with too many fields loses its trailing fields, and the rest end up in the wrong columns. Spark flags it as a
corrupt record, but does the same for a short record, which is harmless. An unclosed quote absorbs the records that
follow it, and Spark does not report that at all, so quotes are validated on the raw text lines.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featuretable.sources.filesystem import decoded_path

UNCLOSED_QUOTE = "unclosed_quote"
LONG_RECORD = "long_record"

_REASON_DESCRIPTIONS = {
    UNCLOSED_QUOTE: "has an unclosed quote",
    LONG_RECORD: "has a record longer than its header",
}
_MAX_FILES_IN_MESSAGE = 10

# A field as Spark parses it. Quotes in an unquoted field are literal, as are extra quote pairs after a quoted prefix.
_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_CELL_PATTERN = f'(?:"{_QUOTED_TEXT_PATTERN}"(?:[^",]*+"[^",]*+")*+[^",]*+|(?!")[^,]*+)'
_OPENS_CELL_PATTERN = f'(?:{_CELL_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}'
_CLOSES_CELL_PATTERN = rf'{_QUOTED_TEXT_PATTERN}"\s*+'

# Text after a closing quote is harmless only if the line's quotes are balanced. Otherwise that quote opens a new field.
_WELL_FORMED_CELL_PATTERN = f'(?:"{_CLOSES_CELL_PATTERN}|(?!")[^,]*+)'
_COMPLETE_RECORD_PATTERN = rf'{_WELL_FORMED_CELL_PATTERN}(?:,{_WELL_FORMED_CELL_PATTERN})*+|(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+'

# Parser state at the end of a line: between records, inside a quoted field, or invalid.
_BETWEEN, _INSIDE, _BROKEN = 0, 1, 2
_LINES_PER_CHUNK = 2**14


class MalformedFile(NamedTuple):
    """A file that cannot be parsed correctly, and the reason."""

    file: str
    reason: str


class MalformedFileError(ValueError):
    """Raised when the input contains malformed ``files``."""

    def __init__(self, files: Sequence[MalformedFile]):
        super().__init__(files)
        self.files = files

    def __str__(self) -> str:
        messages = [
            f"{file} {_REASON_DESCRIPTIONS[reason]}"
            for file, reason in self.files[:_MAX_FILES_IN_MESSAGE]
        ]
        omitted_count = len(self.files) - len(messages)
        return (
            "; ".join(
                [*messages, f"{omitted_count} more files are damaged"]
                if omitted_count
                else messages
            )
            + "."
        )


def is_long_record(corrupt_record: Column, num_columns: int) -> Column:
    """Return whether a record flagged as corrupt has more than ``num_columns`` fields. False for all other records."""
    return corrupt_record.rlike(
        rf"^\n*+(?:{_CELL_PATTERN},){{{num_columns}}}+"
    ).eqNullSafe(True)


def long_record_error(file_path: Column) -> Column:
    """Return an expression that fails the job with a message naming the file that contains a long record."""
    return F.raise_error(
        F.concat(file_path, F.lit(f" {_REASON_DESCRIPTIONS[LONG_RECORD]}."))
    )


@contextmanager
def reporting_damage() -> Iterator[None]:
    """Re-raise a :func:`long_record_error` from any job as :class:`MalformedFileError`, however Spark wraps it."""
    try:
        yield
    except MalformedFileError:
        raise
    except Exception as error:
        if match := re.search(
            rf"(\S+) {_REASON_DESCRIPTIONS[LONG_RECORD]}\. SQLSTATE", str(error)
        ):
            raise MalformedFileError(
                [MalformedFile(decoded_path(match[1]), LONG_RECORD)]
            ) from error
        raise


def _line_end_state(between_pattern: str, inside_pattern: str) -> Column:
    ends_between, ends_inside = (
        F.col("value").rlike(rf"^(?:{pattern})\z")
        for pattern in (between_pattern, inside_pattern)
    )
    return F.when(ends_between, _BETWEEN).when(ends_inside, _INSIDE).otherwise(_BROKEN)


def _line_state_transitions() -> tuple[Column, Column]:
    return (
        _line_end_state(_COMPLETE_RECORD_PATTERN, _OPENS_CELL_PATTERN).alias("between"),
        _line_end_state(
            f"{_CLOSES_CELL_PATTERN}(?:,{_CELL_PATTERN})*+",
            f"{_QUOTED_TEXT_PATTERN}|{_CLOSES_CELL_PATTERN},{_OPENS_CELL_PATTERN}",
        ).alias("inside"),
    )


def multiline_cell_flags() -> tuple[Column, Column]:
    """Flag whether a line ``opens`` a multiline field if it starts a record, and ``closes`` one if it continues it."""
    has_quote, (from_between, from_inside) = (
        F.col("value").contains('"'),
        _line_state_transitions(),
    )
    return (has_quote & (from_between == _INSIDE)).alias("opens"), (
        has_quote & (from_inside == _BETWEEN)
    ).alias("closes")


def _classify_quoted_lines(lines_df: DataFrame) -> DataFrame:
    """Number the lines that contain a quote and add their end state for each start state, ``between`` or ``inside``."""
    return lines_df.filter(F.col("value").contains('"')).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        *_line_state_transitions(),
    )


def _compute_chunk_transitions(lines_df: DataFrame) -> DataFrame:
    """Compute the state transition of each bounded ``chunk`` of quoted lines, and whether any line ``closes_cell``.

    A typical line is a complete record and cannot continue a field. Such lines are not shuffled and only leave a gap in
    the line numbers, so the cost beyond the scan scales with the number of multiline fields.
    """
    atypical_line_sql = f"IF(between = {_BETWEEN} AND inside = {_BROKEN}, NULL, struct(line, between, inside))"
    identity_sql = f"{_BETWEEN} AS between, {_INSIDE} AS inside"
    next_state_exprs = (
        f"""CASE WHEN so_far.{start_state} = {_BETWEEN} THEN next.between
                 WHEN so_far.{start_state} = {_INSIDE} AND next.line = so_far.line + 1 THEN next.inside
                 ELSE {_BROKEN} END AS {start_state}"""
        for start_state in ("between", "inside")
    )
    transition_sql = f"""aggregate(
        array_append(sort_array(collect_list({atypical_line_sql})), struct(max(line) + 1 AS line, {identity_sql})),
        struct(min(line) - 1 AS line, {identity_sql}),
        (so_far, next) -> struct(next.line, {", ".join(next_state_exprs)}))"""
    return lines_df.groupBy(
        "file", "block", F.expr(f"line DIV {_LINES_PER_CHUNK}")
    ).agg(
        F.expr(transition_sql).alias("chunk"),
        F.bool_or(F.col("inside") == _BETWEEN).alias("closes_cell"),
    )


def _fold_chunk_transitions(start_state: int) -> Column:
    return F.expr(
        f"""aggregate(
        sort_array(collect_list(struct(block, chunk))).chunk,
        {start_state},
        (so_far, next) -> decode(so_far, {_BETWEEN}, next.between, {_INSIDE}, next.inside, {_BROKEN}))"""
    )


def _compute_file_end_states(lines_df: DataFrame) -> DataFrame:
    """Compute the end state of each ``file`` by folding its quoted lines in bounded chunks, then folding the chunks."""
    return (
        _compute_chunk_transitions(lines_df)
        .groupBy("file")
        .agg(_fold_chunk_transitions(_BETWEEN).alias("end"))
    )


def with_block_quote_states(blocks_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Add ``starts_inside``, ``ends_inside`` and ``closes_cell`` flags to each ``block`` of a well-formed ``file``.

    A block either resets the quote state regardless of its start state, preserves it, or toggles it. Only the toggles
    since the last reset therefore matter.
    """
    transitions_df = (
        _compute_chunk_transitions(_classify_quoted_lines(lines_df))
        .groupBy("file", "block")
        .agg(
            (_fold_chunk_transitions(_BETWEEN) == _INSIDE).alias("enters"),
            (_fold_chunk_transitions(_INSIDE) == _BETWEEN).alias("leaves"),
            F.bool_or("closes_cell").alias("closes_cell"),
        )
    )
    file_window, run_window = (
        Window.partitionBy(*keys).orderBy("block")
        for keys in (["file"], ["file", "run"])
    )
    return (
        blocks_df.join(transitions_df, ["file", "block"], "left")
        .fillna(False)
        .withColumn(
            "run", F.count_if(F.col("enters") != F.col("leaves")).over(file_window)
        )
        .withColumn("ends_inside", F.count_if("enters").over(run_window) % 2 == 1)
        .withColumn(
            "starts_inside", F.lag("ends_inside", default=False).over(file_window)
        )
        .drop("enters", "leaves", "run")
    )


def find_unclosed_quotes(
    spark: SparkSession, path: str, single_line: bool = False
) -> list[MalformedFile]:
    """Return the files that end inside a quoted field, or where an unclosed field runs into another's opening quote.

    With ``single_line``, every quote must close on the line where it opens. Large files are split across tasks in
    either mode.
    """
    lines_df = _classify_quoted_lines(
        spark.read.text(str(path), lineSep=None if single_line else "\n")
    )
    end_states_df = (
        lines_df.withColumnRenamed("between", "end")
        if single_line
        else _compute_file_end_states(lines_df)
    )
    return collect_malformed_files(
        end_states_df.filter(F.col("end") != _BETWEEN).select("file").distinct(),
        UNCLOSED_QUOTE,
    )


def collect_malformed_files(files: DataFrame, reason: str) -> list[MalformedFile]:
    """Collect the files in the first column, which must be distinct, as sorted :class:`MalformedFile` entries.

    This is safe because the driver already holds at least as many paths to plan the scan.
    """
    return sorted(
        MalformedFile(decoded_path(file), reason) for file, *_ in files.collect()
    )
