"""Tests that chunked text processing preserves results and limits peak memory for very long texts."""

import os
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from featuretable.llm import arrays, quality
from featuretable.llm.decontamination import winnow
from featuretable.llm.probminhash import Shingles, compute_signatures
from featuretable.llm.queries import SEQUENCE_TOKENIZER
from featuretable.llm.tokens import Encoder
from featuretable.llm.words import Words
from tests.llm.support import EDGE_CASE_DOCUMENTS, generate_text

STEPS = ("quality counts", "fingerprints", "shingles", "signatures", "token ids")


@pytest.fixture(scope="module")
def steps():
    encoder = Encoder(
        Path(os.environ["TOKENIZER_DIR"], SEQUENCE_TOKENIZER).read_text(
            encoding="utf-8"
        )
    )
    return {
        "quality counts": lambda texts: [
            counts.to_numpy() for counts in quality._compute_counts(texts).flatten()
        ],
        "fingerprints": lambda texts: winnow(Words.normalized(texts), 10, 5),
        "shingles": lambda texts: Shingles.of(texts, 5),
        "signatures": lambda texts: compute_signatures(Shingles.of(texts, 5), 192),
        "token ids": lambda texts: encoder.encode(texts, 0),
    }


@pytest.fixture(scope="module")
def long_text():
    """Return an Arrow array with one single-line synthetic text of 20 million characters."""
    words = np.array(generate_text("vocabulary", 20_000).split(), object)
    return pa.array(
        [" ".join(np.random.default_rng(0).choice(words, 3_500_000))[:20_000_000]]
    )


@pytest.mark.parametrize("chunk_values", [1, 7, 100])
@pytest.mark.parametrize("step", STEPS)
def test_results_are_independent_of_chunk_boundaries(
    steps, monkeypatch, step, chunk_values
):
    repeated_line = f"{generate_text('refrain', 12)}.\n"
    repetitive_text = (
        repeated_line * 3 + generate_text("verse", 90).upper() + " #1\n" + repeated_line
    )
    texts = pa.array(
        [
            repetitive_text,
            *((text or "")[:1500] for _, text in EDGE_CASE_DOCUMENTS),
            "la " * 40,
            repetitive_text,
        ]
    )
    expected = steps[step](texts)
    monkeypatch.setattr(arrays, "CHUNK_VALUES", chunk_values)
    np.testing.assert_equal(list(steps[step](texts)), list(expected))


@pytest.mark.parametrize("step", STEPS)
def test_long_text_peak_memory_is_under_200_mb(steps, long_text, step):
    tracemalloc.start()
    try:
        steps[step](long_text)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    # Arrow holds an additional copy of the text that tracemalloc does not track.
    assert peak_bytes + long_text.nbytes < 200e6
