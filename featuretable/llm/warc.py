"""Read and write web pages as WARC 1.1 archives, with one gzip member per record and deduplicated payloads.

Record ids, headers and digests are derived only from the pages, so the output is byte-for-byte reproducible.
"""

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featuretable.llm import shards
from featuretable.llm.tasks import Batches, sanitize_text
from featuretable.runtime import broadcast_if_small

MAX_FILE_BYTES = 10**9
MIN_REVISIT_BYTES = 100
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# Standard WARC profile for a revisit whose payload is identical to that of an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_WARCINFO_BLOCK = b"software: featuretable\r\nformat: WARC File Format 1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_COMPRESSION_LEVEL = 6
_BYTES_PER_BATCH = 2**22

_MANIFEST_SCHEMA = "file string, records long, bytes long, sha256 string"
_RECORD_SCHEMA = """page_id long, url string, date string, record_type string, record_id string, refers_to string,
    payload_digest string, payload binary"""


def _block_digest(block: bytes) -> str:
    return f"sha256:{hashlib.sha256(block).hexdigest()}"


def _build_gzip_member(headers: dict[str, object], block: bytes) -> bytes:
    """Serialize and compress one record, omitting headers whose value is None."""
    fields = headers | {
        "WARC-Block-Digest": _block_digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return gzip.compress(
        b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        _COMPRESSION_LEVEL,
        mtime=0,
    )


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _target_uri(url: str) -> str:
    return (
        re.sub(r"[\x00-\x20\x7F]", lambda match: quote(match[0]), url) or "about:blank"
    )


def _build_warcinfo_record(file_name: str, date: str, first_record: bytes) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(
            file_name, hashlib.sha256(first_record).hexdigest()
        ),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(headers, _WARCINFO_BLOCK)


def _build_page_record(page: dict, duplicate_index: int, date: str) -> bytes:
    """Build a page's response or revisit record. ``duplicate_index`` is the number of identical preceding rows."""
    original = page["original"]
    digest = page["digest"]
    is_revisit = original and (
        duplicate_index
        or (original["page_id"], original["url"]) != (page["page_id"], page["url"])
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(
            page["page_id"], page["url"], date, digest, duplicate_index
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(page["payload"])
    if not is_revisit:
        return _build_gzip_member(headers, http_header + page["payload"])
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            original["page_id"], original["url"], date, digest, 0
        ),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return _build_gzip_member(headers | revisit_headers, http_header)


def _iter_page_records(batches: Batches, date: str) -> Iterator[bytes]:
    pages = (page for batch in batches for page in batch.to_pylist())
    for _, duplicates in groupby(pages, itemgetter("page_id", "url", "digest")):
        for duplicate_index, page in enumerate(duplicates):
            yield _build_page_record(page, duplicate_index, date)


def _write_shard(
    batches: Batches, directory: str, date: str, file_bytes: int
) -> Batches:
    shard_id = TaskContext.get().partitionId()
    # Reserve space for the leading warcinfo record, using its uncompressed size as an upper bound.
    available_bytes = file_bytes - len(
        gzip.decompress(_build_warcinfo_record("pages-00000-00000.warc.gz", date, b""))
    )
    for part, records in shards.split_by_size(
        _iter_page_records(batches, date), len, available_bytes
    ):
        file_name = f"pages-{shard_id:05d}-{part:05d}.warc.gz"
        checksum = hashlib.sha256()
        first_record = next(records)
        num_members = 0
        with shards.committed_file(directory, file_name) as stream:
            for member in chain(
                [_build_warcinfo_record(file_name, date, first_record), first_record],
                records,
            ):
                stream.write(member)
                checksum.update(member)
                num_members += 1
            file_size = stream.tell()
        manifest_entry = {
            "file": file_name,
            "records": num_members - 1,
            "bytes": file_size,
            "sha256": checksum.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([manifest_entry])


def write_warc(
    pages: DataFrame,
    output_dir: str | None = None,
    date: str = UNKNOWN_DATE,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    shard_bytes: int = shards.SHARD_BYTES,
    file_bytes: int = MAX_FILE_BYTES,
) -> str:
    """Write one record per (``page_id``, ``url``, ``html``) row in ``page_id`` order, and return the new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ``page_id`` (then ``url``)
    is written as a response, and all others, including its own duplicate rows, as revisits of it. Null ids rank last
    when choosing the response. Null ``html`` is written as an empty payload. A null or empty ``url`` becomes
    ``about:blank``, and spaces and control characters in URLs are percent-encoded. Other columns are ignored.

    Each task writes about ``shard_bytes`` of payload. No file exceeds ``file_bytes`` after compression, unless a single
    record does. The manifest lists each file's record count, size and SHA-256, and is empty for empty input.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    input_df = pages.select(
        F.col("page_id").cast("long"),
        sanitize_text("url").alias("url"),
        payload.alias("payload"),
    )
    hashed_df = input_df.withColumn("digest", F.sha2("payload", 256))
    originals = (
        hashed_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.min(F.struct(F.isnull("page_id"), "page_id", "url")).alias("original"),
            F.count("*").alias("pages"),
        )
        .where("pages > 1")
        .drop("pages")
    )
    sort_key = shards.shard_sort_key("page_id", "url", "payload")
    bounds = shards.compute_shard_bounds(
        input_df, sort_key, F.length("payload"), shard_bytes
    )
    sorted_df = shards.sort_into_shards(
        hashed_df.join(broadcast_if_small(originals), "digest", "left"),
        sort_key,
        bounds,
    )
    return shards.publish_files(
        sorted_df,
        lambda batches, directory: _write_shard(batches, directory, date, file_bytes),
        _MANIFEST_SCHEMA,
        output_dir,
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and block of each record in an uncompressed stream, raising on a block digest mismatch."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(
                f"Expected the start of a WARC record, found {version[:40]!r}."
            )
        headers = {}
        while line := stream.readline().removesuffix(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        if headers["WARC-Block-Digest"] != _block_digest(block):
            raise ValueError(
                f"The record {headers['WARC-Record-ID']} does not match its digest."
            )
        stream.read(len(_BLANK_LINE))
        yield headers, block


def _read_warc_file(file: pa.NativeFile, manifest_entry: dict) -> Iterator[dict]:
    num_records = 0
    for headers, block in parse_records(gzip.open(file)):
        if headers["WARC-Type"] != "warcinfo":
            num_records += 1
            yield {
                "page_id": (
                    int(headers["WARC-Page-ID"]) if "WARC-Page-ID" in headers else None
                ),
                "url": headers["WARC-Target-URI"],
                "date": headers["WARC-Date"],
                "record_type": headers["WARC-Type"],
                "record_id": headers["WARC-Record-ID"],
                "refers_to": headers.get("WARC-Refers-To"),
                "payload_digest": headers["WARC-Payload-Digest"].removeprefix(
                    "sha256:"
                ),
                "payload": (
                    block.partition(_BLANK_LINE)[2]
                    if headers["WARC-Type"] == "response"
                    else None
                ),
            }
    if num_records != manifest_entry["records"]:
        raise ValueError(
            f"{manifest_entry['file']} has {num_records} records, but the manifest lists {manifest_entry['records']}."
        )


def read_warc(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory written by :func:`write_warc`, returning one row per page record.

    Records are validated against their digests and the manifest. A revisit has a null ``payload``, and its
    ``refers_to`` is the ``record_id`` of the response that stores the payload.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def estimate_size(record: dict) -> int:
        return len(record["payload"] or b"") + len(record["url"])

    def read_batches(file: pa.NativeFile, manifest_entry: dict) -> Batches:
        for _, records in shards.split_by_size(
            _read_warc_file(file, manifest_entry), estimate_size, _BYTES_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(list(records), schema)

    return shards.read_files(
        shards.read_manifest(spark, directory), directory, read_batches, _RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add a ``response`` struct of ``columns``, taken from the record itself or, for a revisit, from its response."""
    responses = records.where("record_type = 'response'").withColumn(
        "response", F.struct(*columns)
    )
    response_lookup = responses.select(
        F.col("record_id").alias("refers_to"), "response"
    )
    return responses.unionByName(
        records.where("record_type = 'revisit'").join(
            response_lookup, "refers_to", "left"
        )
    )
