"""Synthetic text and DataFrames for the training-data operator tests."""

import os
import random
import re
from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import make_df

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouéü"]


def generate_text(seed: object, num_words: int) -> str:
    """Generate ``num_words`` random synthetic words, determined by ``seed``."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: object) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in random.Random(str(seed)).sample(range(len(words)), num_edits):
        words[index] = generate_text((seed, index), 1) + "x"
    return " ".join(words)


# Edge cases: null, empty and very long text, unusual whitespace, and null, extreme or duplicate IDs.
EDGE_CASE_DOCUMENTS = [
    (-(2**63) + 1, None),
    (-2, ""),
    (-1, " \t\r\n\x0b\x0c"),
    (9001, "?!"),
    (
        9002,
        "Ünï\u00a0cödé \u2003 日本語\u3000 😀e\u0301 \u0301 \x00 İΣ it's <|endoftext|> \u0085\n",
    ),
    (9003, generate_text("long", 60_000)),
    (9004, "x" * 5_000),
    (9005, generate_text("twice", 30)),
    (9005, generate_text("twice", 30)),
    (9005, generate_text("same id", 30)),
    (None, generate_text("no id", 30)),
    (None, None),
    (2**63 - 1, "last"),
]

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "key",
    "node",
    "score",
    "kept",
    "N_WORDS",
    "group",
    "count",
    "ids",
    "offset",
    "label",
    "block",
    "a.b",
    "_",
)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.withColumns(
        {name: F.lit("extra") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and the conflicting columns."""
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows).coalesce(2)
    )


def normalize_words(text: str | None) -> list[str]:
    """Split text into words with ASCII letters lowercased, as the matching operators do."""
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


@cache
def _tokenizer(file_name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], file_name)
    )
    tokenizer.encode_special_tokens = True
    return tokenizer


@cache
def plain_ids(file_name: str, text: str | None) -> list[int]:
    """Return reference token IDs by encoding the whole text directly with the tokenizer library."""
    return _tokenizer(file_name).encode(text or "", add_special_tokens=False).ids
