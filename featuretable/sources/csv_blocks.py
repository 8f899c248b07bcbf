"""Parallel reads of CSV files whose fields may contain line breaks.

Spark reads a multiline CSV file in a single task, because a block alone does not show whether it starts inside a quoted
field. This module first scans the quotes to determine that for every block. Each task then joins the lines of its own
blocks into records, and only the fragments of records that span block boundaries are shuffled.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from featuretable.functions.expressions import string_array_sql
from featuretable.sources.csv_damage import (
    multiline_cell_flags,
    with_block_quote_states,
)

_UNSPLITTABLE_FILE_PATTERN = r"(?i)\.(gz|gzip|deflate|lz4|snappy|zst|zstd)\z"
_BLOCK_KEY_EXPR = "xxhash64(_metadata.file_path, _metadata.file_block_start, _metadata.file_block_length)"
_FRAGMENT_SCHEMA = "text binary, row long, is_whole boolean, is_header boolean, file int, block long, piece long"


def has_large_splittable_file(spark: SparkSession, paths: Sequence[str]) -> bool:
    """Whether a file that can be split is larger than ``spark.sql.files.maxPartitionBytes``."""
    size_setting = spark.conf.get("spark.sql.files.maxPartitionBytes")
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size_setting.lower()).groups()
    max_bytes = int(number) * 1024 ** " kmgtp".index(unit)
    files_df = spark.read.load(list(paths), "binaryFile")
    return (
        files_df.filter(
            (F.col("length") > max_bytes)
            & ~F.col("path").rlike(_UNSPLITTABLE_FILE_PATTERN)
        ).count()
        > 0
    )


def _list_blocks(lines_df: DataFrame) -> list[Row]:
    """Collect the blocks in file order. This is safe because the driver already holds as many to plan the scan."""
    blocks_df = lines_df.groupBy(
        F.expr(_BLOCK_KEY_EXPR).alias("key"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
    ).agg(F.bool_or(F.col("value") != "").alias("has_text"))
    return sorted(
        with_block_quote_states(blocks_df, lines_df).collect(),
        key=lambda block: (block.file, block.block),
    )


def _index_block_starts(blocks: Sequence[Row]) -> dict[int, tuple]:
    """Map each block key to (file index, offset, offset of the block where its first record starts, header pending)."""
    block_starts = {}
    for file_index, (_, file_blocks) in enumerate(
        groupby(blocks, lambda block: block.file)
    ):
        start_offset = 0
        in_quotes = False
        header_pending = True
        for block in file_blocks:
            block_starts[block.key] = (
                file_index,
                block.block,
                start_offset if in_quotes else block.block,
                header_pending,
            )
            if not in_quotes or block.closes_cell:
                start_offset = block.block
            in_quotes = block.ends_inside
            header_pending = header_pending and not block.has_text
    return block_starts


def _make_line_joiner(
    block_starts: Mapping[int, tuple],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function that joins lines into ``_FRAGMENT_SCHEMA`` rows.

    It holds only one batch and one incomplete record in memory at a time.
    """

    def split_by_block(batches):
        for batch in batches:
            keys = batch["key"].to_numpy()
            boundaries = sorted(
                {0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)}
            )
            yield from (
                batch.slice(start, end - start) for start, end in pairwise(boundaries)
            )

    def find_record_ends(lines, in_quotes):
        opens, closes = (
            lines[name].to_numpy(zero_copy_only=False) for name in ("opens", "closes")
        )
        transitions = np.flatnonzero(opens | closes)
        states = [in_quotes]
        for index in transitions:
            states.append(not closes[index] if states[-1] else opens[index])
        return (
            np.flatnonzero(~np.repeat(states, np.diff([0, *transitions, len(lines)])))
            + 1,
            states[-1],
        )

    def concat_lines(lines, ends):
        return pc.binary_join(
            pa.LargeListArray.from_arrays(np.append(0, ends), lines),
            pa.scalar(b"\n", lines.type),
        )

    def iter_record_texts(batches, in_quotes):
        """Yield arrays of record texts, each with a flag for whether those records end in this block."""
        buffered = []
        for batch in batches:
            ends, in_quotes = find_record_ends(batch, in_quotes)
            buffered.append(batch["line"])
            if len(ends):
                lines = pa.concat_arrays(buffered)
                ends += len(lines) - len(batch)
                yield concat_lines(lines, ends), True
                buffered = [lines[ends[-1] :]]
        if in_quotes:
            lines = pa.concat_arrays(buffered)
            yield concat_lines(lines, len(lines)), False

    def join_lines(batches):
        for key, block_batches in groupby(
            split_by_block(batches), lambda batch: batch["key"][0].as_py()
        ):
            if key not in block_starts:
                raise RuntimeError(
                    "A CSV file was cut differently in two scans; set spark.sql.files.minPartitionNum."
                )
            (file_index, block_offset, start_offset, header_pending), row_count = (
                block_starts[key],
                0,
            )
            for texts, ends_in_block in iter_record_texts(
                block_batches, start_offset != block_offset
            ):
                row_numbers = np.arange(row_count, row_count + len(texts))
                row_count = row_count + len(texts)
                start_offsets = np.where(row_numbers == 0, start_offset, block_offset)
                is_header = np.zeros(len(texts), bool)
                if header_pending and len(
                    non_empty := np.flatnonzero(pc.binary_length(texts))
                ):
                    is_header[non_empty[0]], header_pending = True, False
                yield pa.record_batch(
                    {
                        "text": texts,
                        "row": row_numbers,
                        "is_whole": (start_offsets == block_offset) & ends_in_block,
                        "is_header": is_header,
                        "file": np.full(len(texts), file_index, np.int32),
                        "block": start_offsets,
                        "piece": np.full(len(texts), block_offset),
                    }
                )

    return join_lines


def read_raw_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return each record's raw ``_text``, an ``_is_header`` flag, and a ``_place`` struct that sorts in file order.

    The files must not contain unclosed quotes.
    """
    lines_df = spark.read.text(list(paths), lineSep="\n")
    blocks = _list_blocks(lines_df)
    block_starts = _index_block_starts(blocks)
    block_key = F.expr(_BLOCK_KEY_EXPR)

    def build_fragments(df: DataFrame) -> DataFrame:
        flagged_df = df.select(
            block_key.alias("key"),
            F.col("value").cast("binary").alias("line"),
            *multiline_cell_flags(),
        )
        return flagged_df.mapInArrow(_make_line_joiner(block_starts), _FRAGMENT_SCHEMA)

    records_df = build_fragments(lines_df).filter("is_whole").drop("is_whole", "piece")
    if spanned_keys := [
        block.key for block in blocks if block.starts_inside or block.ends_inside
    ]:
        sorted_fragments = F.expr(
            "sort_array(collect_list(struct(piece, string(text) AS text))).text"
        )
        reassembled_df = (
            build_fragments(lines_df.filter(block_key.isin(spanned_keys)))
            .filter("NOT is_whole")
            .groupBy("file", "block")
            .agg(
                F.concat_ws("\n", sorted_fragments).cast("binary").alias("text"),
                F.max("row").alias("row"),
                F.bool_or("is_header").alias("is_header"),
            )
        )
        records_df = records_df.unionByName(reassembled_df)
    files_sql = string_array_sql(dict.fromkeys(block.file for block in blocks))
    position_sql = (
        f"struct(coalesce({files_sql}[file], '') AS file, block, row) AS _place"
    )
    return records_df.selectExpr(
        "string(text) AS _text", "is_header AS _is_header", position_sql
    )
