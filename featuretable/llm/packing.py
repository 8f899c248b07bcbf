"""Pack documents into fixed-capacity training sequences using the minimum bin slack heuristic.

Only documents longer than a sequence are split into chunks. Each sequence starts with the longest remaining chunk. A
subset-sum search over the available lengths then finds the tightest fill, and those chunks are removed from the pool.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featuretable.functions.expressions import column
from featuretable.llm.arrays import (
    iter_byte_slices,
    sizes_to_offsets,
    sizes_to_row_indices,
    pack,
    concat_ranges,
)
from featuretable.llm.shards import MAX_SHARDS, split_by_size
from featuretable.llm.tasks import SLICE_BYTES, Batches, map_batches, sanitize_text
from featuretable.llm.tokens import load_encoder, broadcast_tokenizer

SEQUENCE_LENGTH = 2048
DOCUMENTS_PER_TASK = 20_000

# Maximum number of tokens a task buffers and packs at once (64 MiB of token ids).
POOL_TOKENS = 2**24

_RELAXED_SLACKS = (2, 8, 32, 128)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split documents longer than ``capacity`` into chunks.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (offset in the document), ``length`` and ``ids``
    (little-endian uint32). Only a document's first chunk can be partial. A null or empty text yields one chunk with only
    ``end_id``. Each row is a separate document, even if its ``doc_id`` is null or duplicated. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def chunk_batches(batches: Batches) -> Batches:
        for batch in batches:
            encoder = load_encoder(tokenizer_bc.value)
            for rows in iter_byte_slices(batch["text"], SLICE_BYTES):
                ids, offsets = encoder.encode(batch["text"][rows], end_id)
                doc_lengths = np.diff(offsets)
                chunk_counts = -(-doc_lengths // capacity)
                doc_idx = sizes_to_row_indices(chunk_counts)
                chunk_idx = concat_ranges(0, chunk_counts)
                ends = (doc_lengths - (chunk_counts - 1) * capacity)[
                    doc_idx
                ] + chunk_idx * capacity
                lengths = np.minimum(ends, capacity)
                columns = [
                    batch["doc_id"][rows].take(doc_idx),
                    chunk_idx.astype(np.int32),
                    ends - lengths,
                    lengths,
                ]
                yield pa.record_batch(
                    [*columns, pack(ids, sizes_to_offsets(lengths))], names=schema.names
                )

    schema = StructType.fromDDL(
        "doc_id long, piece int, start long, length long, ids binary"
    )
    return map_batches(
        docs.select(F.col("doc_id").cast("long"), sanitize_text("text").alias("text")),
        chunk_batches,
        schema,
    )


def find_best_subset_sum(
    sorted_lengths: list[int], length_counts: Counter, target: int, slack: int = 0
) -> list[int]:
    """Return the lengths with the largest sum not exceeding ``target``, using each at most its count in ``length_counts``.

    ``sorted_lengths`` must be ascending. Bit s of ``reachable`` is set if some subset sums to s. Long chunks are tried
    first and the search stops within ``slack`` of the target, which saves short chunks for the sequences that need them.
    """
    reachable = 1
    mask = (2 << target) - 1
    history = []
    for length in reversed(sorted_lengths[: bisect_right(sorted_lengths, target)]):
        for _ in range(length_counts[length]):
            extended = (reachable | reachable << length) & mask
            if extended == reachable:
                break
            history.append((length, reachable))
            reachable = extended
        if reachable >> max(target - slack, 0):
            break

    remaining = reachable.bit_length() - 1
    selected = []
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> remaining & 1:
            selected.append(length)
            remaining -= length
    return selected


def _fill_bins(
    length_counts: Counter, capacity: int, slack: int
) -> Iterator[list[int]]:
    available = sorted(length_counts)
    while available:
        longest = available[-1]
        length_counts[longest] -= 1
        pattern = [
            longest,
            *find_best_subset_sum(available, length_counts, capacity - longest, slack),
        ]
        length_counts[longest] += 1
        # Reuse the pattern, since it remains the best fit until one of its lengths runs out.
        pattern_counts = Counter(pattern)
        repeats = min(
            length_counts[length] // count for length, count in pattern_counts.items()
        )
        for length, count in pattern_counts.items():
            length_counts[length] -= repeats * count
            if not length_counts[length]:
                available.remove(length)
        yield from [pattern] * repeats


def _minimize_bins(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack with zero slack, then retry with more if above the lower bound, as exact fits can exhaust short items early."""
    bins = list(_fill_bins(Counter(lengths), capacity, slack=0))
    for slack in _RELAXED_SLACKS:
        if len(bins) > math.ceil(sum(lengths) / capacity):
            bins = min(
                bins, list(_fill_bins(Counter(lengths), capacity, slack)), key=len
            )
    return bins


def pack_minimum_slack(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin index and its offset within that bin."""
    if not 1 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"Every length must be between 1 and {capacity}.")
    bins = _minimize_bins(lengths.tolist(), capacity)
    slot_lengths = np.concatenate(bins)
    slots_per_bin = np.fromiter(map(len, bins), np.int64)
    slot_bins = sizes_to_row_indices(slots_per_bin)
    slot_starts = sizes_to_offsets(slot_lengths)
    slot_offsets = (
        slot_starts[:-1] - slot_starts[sizes_to_offsets(slots_per_bin)][slot_bins]
    )
    item_to_slot = np.empty_like(slot_lengths)
    item_to_slot[np.argsort(lengths, kind="stable")] = np.argsort(
        slot_lengths, kind="stable"
    )
    return slot_bins[item_to_slot], slot_offsets[item_to_slot]


def pack_chunks(
    chunks: DataFrame,
    documents: int,
    capacity: int = SEQUENCE_LENGTH,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Assign each row of :func:`tokenize_and_chunk` a ``sequence_id`` and an ``offset`` in it, contiguous from 0.

    Chunks are hash-partitioned, with the partition count derived from the number of ``documents``. Every task therefore
    sees the same length distribution, and duplicate documents do not cause skew. A task packs ``pool_tokens`` at a time.
    Extra columns are passed through, and existing ``sequence_id`` and ``offset`` columns are replaced. Empty input
    produces no rows.
    """
    input_df = chunks.drop("sequence_id", "offset")

    def pack_partition(batches: Batches) -> Batches:
        next_id = TaskContext.get().partitionId() << 32
        for _, pool_batches in split_by_size(
            batches, lambda batch: pc.sum(batch["length"]).as_py(), pool_tokens
        ):
            pool = pa.Table.from_batches(pool_batches)
            bins, offsets = pack_minimum_slack(pool["length"].to_numpy(), capacity)
            packed = pool.append_column("sequence_id", [bins + next_id]).append_column(
                "offset", [offsets]
            )
            yield from packed.to_batches()
            next_id += bins.max() + 1

    num_partitions = min(documents // DOCUMENTS_PER_TASK + 1, MAX_SHARDS)
    # Sorting by hash interleaves the documents. The ordering is total, so a retried task packs the same sequences.
    sort_keys = [
        F.xxhash64("doc_id", "piece"),
        F.xxhash64(*map(column, input_df.columns)),
    ]
    partitioned = input_df.repartition(
        num_partitions, "doc_id", "piece", "length"
    ).sortWithinPartitions(*sort_keys)
    schema = StructType(
        [*input_df.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    return map_batches(partitioned, pack_partition, schema)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Run :func:`tokenize_and_chunk` and :func:`pack_chunks`, returning each chunk's token ids and sequence position."""
    return pack_chunks(
        tokenize_and_chunk(docs, tokenizer_file, end_id, capacity),
        docs.count(),
        capacity,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus its chunks' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
