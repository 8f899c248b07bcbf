"""Tests for sequence packing with the minimum bin slack heuristic."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from featuretable.llm import packing, queries
from featuretable.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    find_best_subset_sum,
    pack_minimum_slack,
    pack_documents,
    pack_chunks,
)
from featuretable.llm.tokens import TOKEN_DTYPE, get_tokenizer_path
from featuretable.runtime import materialize
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    plain_ids,
    generate_text,
)
from tests.support import assert_rows_equal

TOKENIZER = queries.SEQUENCE_TOKENIZER


def reference_pieces(rows, capacity):
    for doc_id, text in rows:
        token_ids = np.array([*plain_ids(TOKENIZER, text), 0], TOKEN_DTYPE)
        for chunk_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def count_gapless_sequences(placements, capacity) -> int:
    sequences = defaultdict(list)
    for sequence_id, offset, length in placements:
        sequences[sequence_id].append((offset, length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == [0, *accumulate(lengths[:-1])]
        assert sum(lengths) <= capacity
    return len(sequences)


@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_finds_largest_subset_sum_within_capacity(lengths, capacity):
    best_subset = find_best_subset_sum(sorted(set(lengths)), Counter(lengths), capacity)
    subset_sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    assert sum(best_subset) == max(total for total in subset_sums if total <= capacity)
    assert Counter(best_subset) <= Counter(lengths)


@given(st.lists(st.integers(1, 20), min_size=1, max_size=60))
def test_packs_items_without_gaps_or_overlaps(lengths):
    bins, offsets = pack_minimum_slack(np.array(lengths), 20)
    assert count_gapless_sequences(zip(bins, offsets, lengths), 20) == bins.max() + 1


def test_prefers_exact_fit_over_greedy_packing():
    bins, _ = pack_minimum_slack(np.array([5, 4, 3, 3, 3, 2]), 10)
    assert bins.max() + 1 == 2
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_minimum_slack(np.array([11]), 10)


def test_packs_edge_case_documents_losslessly_across_tasks_and_pools(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "DOCUMENTS_PER_TASK", 200)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((i, generate_text(i % 100, i % 25)) for i in range(300)),
    ]
    chunks_df = tokenize_and_chunk(
        make_documents_df(spark, rows), get_tokenizer_path(TOKENIZER), 0, capacity=6
    )
    packed_df = materialize(
        pack_chunks(
            chunks_df.selectExpr("*", "'old' AS offset"), len(rows), 6, pool_tokens=1000
        )
    )
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), reference_pieces(rows, 6)
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert count_gapless_sequences(
        packed_df.select("sequence_id", "offset", "length").collect(), 6
    ) == len(sequences)
    for chunk in packed_df.collect():
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[4 * chunk.offset :].startswith(chunk.ids)
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id


def test_empty_input_produces_no_sequences(spark):
    assert assemble_sequences(
        pack_documents(make_documents_df(spark, []), get_tokenizer_path(TOKENIZER), 0)
    ).isEmpty()


def test_layout_job_is_within_one_sequence_of_the_lower_bound(spark, data_root):
    table = pq.read_table(data_root / "sf0.001" / "documents.parquet")
    expected_chunks = list(
        reference_pieces(
            zip(table["doc_id"].to_pylist(), table["text"].to_pylist()), 2048
        )
    )
    layout_df = materialize(queries.sequence_layout(spark, str(data_root / "sf0.001")))
    assert_rows_equal(
        layout_df.drop("sequence_id", "offset"),
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected_chunks],
    )
    n_sequences = count_gapless_sequences(
        layout_df.select("sequence_id", "offset", "length").collect(), 2048
    )
    assert (
        n_sequences <= math.ceil(sum(chunk[3] for chunk in expected_chunks) / 2048) + 1
    )
