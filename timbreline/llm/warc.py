"""Read and write web pages as WARC 1.1 archives (ISO 28500), with one gzip member per record.

Headers, ids and digests are derived only from the pages, so output is byte-for-byte reproducible. Duplicate
payloads are stored once, and the other pages get revisit records that refer to the original.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from io import BytesIO
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from timbreline.llm.batches import to_record_batches
from timbreline.llm.rows import nulls_last
from timbreline.llm.shard_files import (
    read_files,
    read_manifest,
    compute_sort_ranges,
    write_files,
)
from timbreline.llm.text import utf8_bytes
from timbreline.schemas import BIGINT, TEXT, columns
from timbreline.sources.scratch import materialize

# Constants defined by the WARC 1.1 standard.
_VERSION = "WARC/1.1"
_HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"

# Placeholder target URI for pages without a URL, and the punctuation allowed in a URI (RFC 3986).
_UNKNOWN_URI = "urn:x-page:unknown"
_URI_SAFE_CHARS = ":/?#[]@!$&'()*+,;=%"

RECORD_SCHEMA = columns(
    page_id=BIGINT,
    url=TEXT,
    record_type=TEXT,
    payload=BinaryType(),
    payload_bytes=BIGINT,
    payload_digest=TEXT,
    refers_to=BIGINT,
)


@dataclass(frozen=True)
class WarcSettings:
    """Settings for writing WARC archives.

    Each task handles about ``shard_bytes`` of payload and rolls over to a new file at ``file_bytes`` of compressed
    output. Payloads under ``min_revisit_bytes`` are never deduplicated. All records are timestamped with ``date``.
    """

    date: str = "1970-01-01T00:00:00Z"
    min_revisit_bytes: int = 1000
    shard_bytes: int = 32 << 20
    file_bytes: int = 1 << 30
    compression_level: int = 6


def _format_digest(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def _record_id(page_id: int | None, digest: bytes, occurrence: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest.hex()}/{occurrence}').urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url, safe=_URI_SAFE_CHARS) if url else _UNKNOWN_URI


def _serialize_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _serialize_record(page: dict[str, Any], date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    block = _serialize_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"], page["copy"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": _format_digest(page["digest"]),
        "Page-ID": page["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], page["digest"], 1),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += payload
    headers |= {
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Content-Type": _HTTP_RESPONSE_CONTENT_TYPE,
        "Content-Length": len(block),
    }
    return _serialize_headers(_VERSION, headers) + block + _BLANK_LINE


def _find_revisits(page_digests: DataFrame, min_bytes: int) -> DataFrame:
    """Find pages with a duplicate payload, adding the highest-id page with that payload as ``original``."""
    candidates = page_digests.filter(F.col("size") >= min_bytes)
    # Prefer the highest id, breaking ties by write order.
    precedence = F.struct(F.isnull("page_id"), F.bitwise_not("page_id"), "url")
    original = F.min_by(F.struct("page_id", "url"), precedence).alias("original")
    originals = (
        candidates.groupBy("digest")
        .agg(original, F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = candidates.join(materialize(originals, "stored-payloads"), "digest")
    duplicates = duplicates.filter(
        ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    )
    return duplicates.select("rank", "tie", "digest", "original")


def write_warc(
    pages: DataFrame, output_dir: str, settings: WarcSettings = WarcSettings()
) -> DataFrame:
    """Write one record per (page_id, url, html) row, ordered by ``page_id``. Return the manifest with record counts.

    Among pages sharing a large payload, those with the highest id get response records. Null html becomes an
    empty payload, and long payloads are never split. URL characters that are unsafe in a header are
    percent-encoded; a null or empty URL reads back as null. Pages without an id are written last, and get
    revisit records if they duplicate a page with an id. Duplicate rows each get a record, other columns are
    ignored, and empty input produces a manifest with no files.
    """
    payload = utf8_bytes("html")
    sort_keys = ["rank", "tie"]
    keyed = pages.select(
        F.col("page_id").cast("long"),
        nulls_last("page_id").alias("rank"),
        F.xxhash64(payload).alias("tie"),
        F.unhex(F.sha1(payload)).alias("digest"),
        "url",
        payload.alias("payload"),
    )
    page_digests = materialize(
        keyed.withColumn("size", F.length("payload")).drop("payload"), "page-digests"
    )
    ranges = compute_sort_ranges(
        page_digests, sort_keys, F.col("size") + 1, settings.shard_bytes
    )
    # Union the revisit markers and sort them next to their pages, to avoid shuffling payloads for a join.
    combined = keyed.unionByName(
        _find_revisits(page_digests, settings.min_revisit_bytes),
        allowMissingColumns=True,
    )
    page_keys = ["shard", *sort_keys, "digest"]
    is_page = F.col("payload").isNotNull()
    running_window = (
        Window.partitionBy(*page_keys)
        .orderBy("is_page", "url")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ordered = (
        ranges.assign(combined.withColumn("is_page", is_page), "shard")
        .repartitionById(len(ranges), "shard")
        .withColumns(
            {
                "original": F.first("original").over(running_window),
                "copy": F.count("payload").over(running_window),
            }
        )
        .filter("is_page")
        .sortWithinPartitions(*page_keys, "is_page", "url")
    )

    def write_records(sink: pa.NativeFile, rows: Iterator[dict[str, Any]]) -> int:
        record_count = 0
        for page in rows:
            sink.write(
                gzip.compress(
                    _serialize_record(page, settings.date),
                    settings.compression_level,
                    mtime=0,
                )
            )
            record_count += 1
            if sink.tell() >= settings.file_bytes:
                break
        return record_count

    return write_files(ordered, output_dir, ".warc.gz", write_records)


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Read headers up to the first blank line into a dict keyed by lower-case name."""
    headers = {}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(":")
        headers[name.lower()] = value.strip()
    return headers


def _parse_records(stream: BinaryIO) -> Iterator[dict[str, Any]]:
    while version := stream.readline():
        headers = _read_headers(stream)
        block = stream.read(int(headers.get("content-length", 0)))
        if (
            version.strip() != _VERSION.encode()
            or stream.read(len(_BLANK_LINE)) != _BLANK_LINE
        ):
            raise ValueError("not a whole WARC record")
        http_headers, _, payload = block.partition(_BLANK_LINE)
        is_response = headers["warc-type"] == "response"
        digest = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:"))
        block_digest_matches = (
            _format_digest(hashlib.sha1(block).digest()) == headers["warc-block-digest"]
        )
        if not block_digest_matches or (
            is_response and hashlib.sha1(payload).digest() != digest
        ):
            raise ValueError(
                f"record {headers['warc-record-id']} does not match its digests"
            )
        page_ids = {
            name: int(value)
            for name, value in headers.items()
            if name.endswith("page-id")
        }
        yield {
            "page_id": page_ids.get("page-id"),
            "url": (
                None
                if headers["warc-target-uri"] == _UNKNOWN_URI
                else headers["warc-target-uri"]
            ),
            "record_type": headers["warc-type"],
            "payload": payload if is_response else None,
            "payload_bytes": (
                len(payload)
                if is_response
                else int(_read_headers(BytesIO(http_headers))["content-length"])
            ),
            "payload_digest": digest.hex(),
            "refers_to": page_ids.get("refers-to-page-id"),
        }


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the output of ``write_warc`` as ``RECORD_SCHEMA`` rows, verifying each record's digests.

    Revisit records have a null ``payload``, but report the size and hex SHA-1 of the ``refers_to`` page's payload.
    """

    def parse(
        source: pa.NativeFile, _entry: dict[str, Any]
    ) -> Iterator[pa.RecordBatch]:
        with gzip.GzipFile(fileobj=source, mode="rb") as stream:
            yield from to_record_batches(_parse_records(stream), RECORD_SCHEMA)

    return read_files(read_manifest(spark, input_dir), input_dir, parse, RECORD_SCHEMA)
