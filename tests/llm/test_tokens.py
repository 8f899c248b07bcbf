"""Tests for cached tokenization, Elias-Fano encoding and token files."""

import json
import os
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from featuretable.llm import queries, shards
from featuretable.llm.elias_fano import EliasFano
from featuretable.llm.token_files import TokenFile, read_token_files, write_token_files
from featuretable.llm.tokens import TOKEN_DTYPE, Encoder, get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    plain_ids,
    generate_text,
)
from tests.support import assert_rows_equal

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

CHARACTERS = " \n\t\r.,'!1aZé\u0301\x00\x1c\x85\xa0\u1680\u2003\u2028\u3000Σ日😀"
FRAGMENTS = [*CHARACTERS, "  ", "'s", " the", "<|endoftext|>"]


def read_tokenizer_definition(file_name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], file_name).read_text(encoding="utf-8")


@cache
def cramped_encoder(file_name: str) -> Encoder:
    return Encoder(read_tokenizer_definition(file_name), cache_slots=16, cache_ids=400)


@pytest.mark.parametrize("file_name", [BYTE_BPE, WORD_BPE])
@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=40).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(file_name, texts):
    encoder = cramped_encoder(file_name)
    ids, offsets = encoder.encode(pa.array(texts), end_id=7)
    assert encoder.respects_word_ends
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        [*plain_ids(file_name, t), 7] for t in texts
    ]


def test_falls_back_to_full_text_encoding_when_tokenizer_crosses_word_boundaries():
    definition = json.loads(read_tokenizer_definition(BYTE_BPE))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    encoder = Encoder(json.dumps(definition))
    text = "one, two.\nthree"
    assert not encoder.respects_word_ends
    ids, _ = encoder.encode(pa.array([text]), end_id=0)
    assert ids.tolist() == [
        *Tokenizer.from_str(json.dumps(definition)).encode(text).ids,
        0,
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 50) | st.integers(0, 2**64 - 1)).map(sorted),
    st.integers(1, 90),
    st.data(),
)
def test_elias_fano_decodes_any_range(base_values, repeats, data):
    values = np.repeat(np.array(base_values, np.uint64), repeats)
    encoded = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
    start, stop = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    assert encoded.values(start, stop).tolist() == values[start:stop].tolist()
    assert encoded.values(0, len(values)).tolist() == values.tolist()


def test_elias_fano_has_near_optimal_size_and_rejects_invalid_input():
    offsets = np.random.default_rng(0).integers(1, 2000, 50_000).cumsum()
    encoded = EliasFano.encode(offsets)
    assert 8 * len(encoded.to_bytes()) / len(offsets) < 2.2 + np.log2(1000)
    with pytest.raises(IndexError):
        encoded.values(0, len(offsets) + 1)
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode(offsets[::-1])


def test_files_round_trip_in_id_order_and_do_not_depend_on_partitioning(
    spark, tmp_path
):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((3 * n, generate_text(n, n % 90)) for n in reversed(range(1500))),
    ]
    docs = make_documents_df(spark, rows)
    output_dirs = [
        Path(
            write_token_files(
                input_df,
                get_tokenizer_path(WORD_BPE),
                2,
                str(tmp_path / "a b%"),
                2**17,
                2**16,
            )
        )
        for input_df in (docs, docs.repartition(3))
    ]
    files = [
        {path.name: path.read_bytes() for path in output_dir.glob("*.bin")}
        for output_dir in output_dirs
    ]
    assert files[0] == files[1]
    assert len({name.split("-")[1] for name in files[0]}) > 1
    assert any(name.endswith("-00001.bin") for name in files[0])

    actual = sorted(
        read_token_files(spark, str(output_dirs[0])).collect(),
        key=lambda row: row.start,
    )
    ids = [np.frombuffer(row.ids, TOKEN_DTYPE).tolist() for row in actual]
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == [0, *accumulate(map(len, ids[:-1]))]
    expected = [(doc_id, [*plain_ids(WORD_BPE, text), 2]) for doc_id, text in rows]
    assert sorted(zip((row.doc_id for row in actual), ids), key=str) == sorted(
        expected, key=str
    )

    with shards.open_file(str(output_dirs[0].as_uri()), min(files[0])) as file:
        token_file = TokenFile(file)
        assert [token_file[i].tolist() for i in range(len(token_file))] == ids[
            : len(token_file)
        ]
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.BufferReader(files[0][min(files[0])][:-1]))


@pytest.mark.parametrize("rows", [[], [(None, "a")]])
def test_handles_large_token_ids_null_doc_ids_and_empty_input(spark, rows):
    output_dir = write_token_files(
        make_documents_df(spark, rows), get_tokenizer_path(WORD_BPE), end_id=70_000
    )
    expected = [
        (None, 0, np.array([*plain_ids(WORD_BPE, text), 70_000], TOKEN_DTYPE).tobytes())
        for _, text in rows
    ]
    assert_rows_equal(read_token_files(spark, output_dir), expected)


def test_round_trip_job_matches_reference_encoding(spark, data_root):
    data_dir = data_root / "sf0.001"
    start = 0
    expected = []
    for row in (
        pq.read_table(data_dir / "documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array([*plain_ids(WORD_BPE, row["text"]), 2], TOKEN_DTYPE)
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows_equal(queries.token_file_round_trip(spark, str(data_dir)), expected)
