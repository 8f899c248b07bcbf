"""Binary token files for training, with Elias-Fano encoded document boundaries.

File layout (little-endian):

1. the concatenated token ids of all documents, 16-bit if the vocabulary fits and 32-bit otherwise;
2. the start offset of each document and the end offset of the last one, Elias-Fano encoded;
3. each ``doc_id`` minus the first, Elias-Fano encoded; documents with a null ``doc_id`` come first and have no entry;
4. a footer: the sizes of sections 2 and 3, the first ``doc_id``, the bytes per token id, and the magic bytes.

A boundary takes about 12 bits for a 1,000-token document, compared with 64 bits in a plain offset table.
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featuretable.llm import shards
from featuretable.llm.arrays import (
    iter_byte_slices,
    sizes_to_offsets,
    pack,
    run_length_encode,
)
from featuretable.llm.elias_fano import EliasFano
from featuretable.llm.tasks import SLICE_BYTES, Batches, sanitize_text
from featuretable.llm.tokens import (
    TOKEN_DTYPE,
    Encoder,
    load_encoder,
    broadcast_tokenizer,
)

FILE_BYTES = 2**28

_MAGIC_BYTES = b"EFTOKEN1"
_FOOTER = struct.Struct("<QQqB8s")

# Per-document overhead counted towards the file size, to bound the memory needed to build the index.
_INDEX_BYTES_PER_DOCUMENT = 64

_DOCUMENTS_PER_READ = 1024
_TOKENS_PER_READ = 2**20


class _DocumentBatch(NamedTuple):
    doc_ids: pa.Array
    sizes: np.ndarray
    ids: np.ndarray

    def cost(self) -> int:
        return self.ids.nbytes + _INDEX_BYTES_PER_DOCUMENT * len(self.sizes)


class TokenFile:
    """Random-access reader for a token file. Only the two encoded indexes are held in memory."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_start = file.size() - _FOOTER.size
        footer = file.read_at(_FOOTER.size, footer_start) if footer_start >= 0 else b""
        if not footer.endswith(_MAGIC_BYTES):
            raise ValueError("This is not a complete token file.")
        boundary_bytes, doc_id_bytes, self._first_doc_id, token_width, _ = (
            _FOOTER.unpack(footer)
        )
        doc_id_start = footer_start - doc_id_bytes
        self._boundaries = EliasFano.from_bytes(
            file.read_at(boundary_bytes, doc_id_start - boundary_bytes)
        )
        self._doc_ids = EliasFano.from_bytes(file.read_at(doc_id_bytes, doc_id_start))
        self._id_type = np.dtype(f"<u{token_width}")

    def __len__(self) -> int:
        return self._boundaries.count - 1

    def __getitem__(self, number: int) -> np.ndarray:
        """Return the token ids of the document at index ``number``."""
        return self._read_ids(*self._boundaries.values(number, number + 2).tolist())

    def batches(self, token_offset: int = 0) -> Batches:
        """Yield all documents in order, as record batches of ``doc_id``, ``start`` and ``ids``."""
        for start in range(0, len(self), _DOCUMENTS_PER_READ):
            stop = min(start + _DOCUMENTS_PER_READ, len(self))
            doc_ids = self._read_doc_ids(start, stop)
            offsets = self._boundaries.values(start, stop + 1).view(np.int64)
            for low, high in pairwise(
                sizes_to_offsets(run_length_encode(offsets[:-1] // _TOKENS_PER_READ)[1])
            ):
                ids = pack(
                    self._read_ids(offsets[low], offsets[high]),
                    offsets[low : high + 1] - offsets[low],
                )
                global_offsets = offsets[low:high] + token_offset
                yield pa.record_batch(
                    {"doc_id": doc_ids[low:high], "start": global_offsets, "ids": ids}
                )

    def _read_ids(self, start: int, end: int) -> np.ndarray:
        width = self._id_type.itemsize
        return np.frombuffer(
            self._file.read_at((end - start) * width, start * width), self._id_type
        ).astype(TOKEN_DTYPE)

    def _read_doc_ids(self, start: int, stop: int) -> pa.Array:
        null_count = len(self) - self._doc_ids.count
        relative_ids = self._doc_ids.values(
            max(start - null_count, 0), max(stop - null_count, 0)
        )
        non_null_ids = pa.array(relative_ids.view(np.int64) + self._first_doc_id)
        return pa.concat_arrays(
            [pa.nulls(stop - start - len(non_null_ids), pa.int64()), non_null_ids]
        )


def _encode_batches(
    batches: Batches, encoder: Encoder, end_id: int
) -> Iterator[_DocumentBatch]:
    id_dtype = "<u2" if max(encoder.largest_id, end_id) < 2**16 else TOKEN_DTYPE
    for batch in batches:
        for rows in iter_byte_slices(batch["text"], SLICE_BYTES):
            ids, offsets = encoder.encode(batch["text"][rows], end_id)
            # Copy the doc ids, since a view would keep the batch's texts in memory until the file is complete.
            yield _DocumentBatch(
                pa.concat_arrays([batch["doc_id"][rows]]),
                np.diff(offsets),
                ids.astype(id_dtype),
            )


def _write_file(
    stream: pa.NativeFile, doc_batches: Iterable[_DocumentBatch]
) -> tuple[int, int]:
    """Write one token file and return its document and token counts."""
    doc_ids, sizes = [], []
    for batch in doc_batches:
        stream.write(batch.ids)
        doc_ids.append(batch.doc_ids)
        sizes.append(batch.sizes)
        token_width = batch.ids.itemsize
    offsets = sizes_to_offsets(np.concatenate(sizes))
    non_null_ids = pa.concat_arrays(doc_ids).drop_null().to_numpy()
    first_doc_id = int(non_null_ids[0]) if len(non_null_ids) else 0
    indexes = [
        EliasFano.encode(values.view(np.uint64)).to_bytes()
        for values in (offsets, non_null_ids - first_doc_id)
    ]
    stream.write(
        b"".join(indexes)
        + _FOOTER.pack(*map(len, indexes), first_doc_id, token_width, _MAGIC_BYTES)
    )
    return len(offsets) - 1, int(offsets[-1])


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    output_dir: str | None = None,
    shard_bytes: int = shards.SHARD_BYTES,
    file_bytes: int = FILE_BYTES,
) -> str:
    """Tokenize each ``text``, append ``end_id``, write in ascending ``doc_id`` order, and return the new directory.

    Each task encodes about ``shard_bytes`` of text and rolls over to a new file after about ``file_bytes``. Documents
    are never split across files. A null or empty text produces only ``end_id``. Rows with a null ``doc_id`` come
    first. Rows with a duplicate ``doc_id`` are all written, in an order that depends only on their texts. Empty input
    produces an empty manifest. Other columns are ignored.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def write_shard(batches: Batches, directory: str) -> Batches:
        encoded = _encode_batches(
            batches, load_encoder(tokenizer_broadcast.value), end_id
        )
        for part, doc_batches in shards.split_by_size(
            encoded, _DocumentBatch.cost, file_bytes
        ):
            file_name = f"tokens-{TaskContext.get().partitionId():05d}-{part:05d}.bin"
            with shards.committed_file(directory, file_name) as stream:
                num_documents, num_tokens = _write_file(stream, doc_batches)
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "documents": [num_documents],
                    "tokens": [num_tokens],
                }
            )

    input_df = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    sort_key = shards.shard_sort_key("doc_id", "text")
    bounds = shards.compute_shard_bounds(
        input_df, sort_key, F.octet_length("text"), shard_bytes
    )
    sorted_df = shards.sort_into_shards(input_df, sort_key, bounds)
    return shards.publish_files(
        sorted_df, write_shard, "file string, documents long, tokens long", output_dir
    )


def read_token_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory written by :func:`write_token_files`, returning one row per document.

    ``start`` is the total token count of all preceding documents, and ``ids`` holds little-endian uint32 token ids.
    """
    preceding_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return shards.read_files(
        shards.read_manifest(spark, directory).withColumn(
            "start", F.zeroifnull(F.sum("tokens").over(preceding_files))
        ),
        directory,
        lambda file, entry: TokenFile(file).batches(entry["start"]),
        "doc_id long, start long, ids binary",
    )
