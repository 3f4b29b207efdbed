"""Read and write directories of ``.warc.zst`` web archives."""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, left, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from farflung.frames import broadcast_if_small
from farflung.llm import warc_records
from farflung.llm.joins import MAX_BROADCAST_KEYS, join_summary
from farflung.llm.texts import limit_arrow_batch_bytes, null_to_empty, text_digest
from farflung.llm.warc_records import (
    CorruptArchiveError,
    base32_digest,
    format_record,
    read_records,
)
from farflung.workspace import resolve_hadoop_path, materialize

# Spark loads each file as a single value. Larger files are streamed via Arrow file systems instead.
MAX_LOADED_BYTES = 64 << 20

PAGE_URN = "urn:x-page:"

_BATCH_BYTES = 4 << 20
_DICTIONARY_BYTES = 64 << 10
_SAMPLE_PAGES = 1000
_SAMPLE_CHARS = 8192
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_RECORD = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_header": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

Batches = Iterator[pa.RecordBatch]


def read_archives(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the ``*.warc.zst`` files at ``path`` into a DataFrame with one row per record.

    Files are never split across tasks. ``path`` and ``offset`` locate the record's frame, and
    ``headers`` maps lowercase WARC field names to values, comma-separated for repeated fields.
    ``payload`` is the content block, excluding the ``http_header`` of an HTTP message. A record
    with invalid compression, headers, length or digests fails the job if ``strict``; otherwise it
    produces a row with only its location and ``error``. An empty file or directory yields no rows.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(path)
    )
    is_small = col("length") <= MAX_LOADED_BYTES
    small_df = files_df.where(is_small).select("path", "content")
    large_df = files_df.where(~is_small)
    archives_df = small_df.unionByName(
        large_df.select("path"), allowMissingColumns=True
    )

    def parse_archives(batches: Batches) -> Batches:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                with _open(file_path, content) as archive:
                    yield from _records_to_batches(
                        file_path, read_records(archive), strict
                    )

    return archives_df.mapInArrow(parse_archives, from_arrow_schema(_RECORD))


@dataclass(frozen=True)
class ArchiveConfig:
    """WARC writer settings: ``date`` is the fetch time, ``archive_bytes`` the target file size.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id is stored as a response, and the others become revisit records that refer to it.
    """

    date: str = "1970-01-01T00:00:00Z"
    min_revisit_bytes: int = 0
    archive_bytes: int = 32 << 20
    level: int = 3


def write_archives(
    pages: DataFrame, path: str, config: ArchiveConfig = ArchiveConfig()
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new directory.

    The payload is the UTF-8 HTML, or empty if null. The record id is ``PAGE_URN`` followed by the
    page id, and is also the fallback for a null URL. Characters not allowed in URLs are
    percent-encoded. Rows with a null page id are always responses, and duplicate page ids produce
    duplicate record ids. Other columns are ignored. Empty input produces a directory with no
    archives.
    """
    pages = pages.select(
        "page_id", col("url").cast("string"), null_to_empty("html").alias("html")
    )
    dictionary = _train_dictionary(pages, config)

    def compress_pages(batches: Batches) -> Batches:
        records = (_format_page_record(page, config) for page in _iter_rows(batches))
        for archive in _build_archives(records, dictionary, config):
            yield pa.record_batch({"archive": [archive]})

    limit_arrow_batch_bytes(pages.sparkSession)
    records_df = _with_original_ids(pages, config).withColumn(
        "html", col("html").cast("binary")
    )
    archives_df = records_df.mapInArrow(compress_pages, "archive binary").select(
        col("archive").cast("string")
    )
    # The text writer copies bytes unchanged and commits each task once, on any file system. It
    # requires a line separator, so use an empty skippable frame, which readers ignore.
    separator = warc_records.EMPTY_FRAME.decode("ascii")
    archives_df.write.option("maxRecordsPerFile", 1).text(path, "none", separator)
    _rename_archive_files(pages.sparkSession, path)


def _open(path: str, content: pa.BinaryScalar) -> io.BufferedIOBase:
    if content.is_valid:
        return io.BytesIO(content.as_py())
    file_system, fs_path = fs.FileSystem.from_uri(
        quote(path, ":/@").replace("s3a:", "s3:", 1)
    )
    return io.BufferedReader(file_system.open_input_stream(fs_path, None), _BATCH_BYTES)


def _records_to_batches(
    path: str, records: Iterable[dict[str, Any]], strict: bool
) -> Batches:
    rows, n_bytes = [], 0
    for record in records:
        if strict and "error" in record:
            raise CorruptArchiveError(
                f"{path} at byte {record['offset']}: {record['error']}"
            )
        rows.append(record | {"path": path})
        n_bytes += len(record.get("payload", b"")) + 1024
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD)
            rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD)


def _with_original_ids(pages: DataFrame, config: ArchiveConfig) -> DataFrame:
    """Add the ``original`` page id to each revisit, without shuffling HTML by digest alone."""
    pages = pages.withColumn("digest", text_digest(col("html")))
    eligible_df = pages.where(octet_length("html") >= config.min_revisit_bytes)
    digests_df = materialize(eligible_df.select("page_id", "digest"))
    digest_stats = digests_df.groupBy("digest")
    digest_stats = digest_stats.agg(
        F.min("page_id").alias("original"), count("*").alias("n_rows")
    )
    revisits_df = join_summary(digests_df, digest_stats, "digest", "n_rows > 1")
    revisits_df = materialize(
        revisits_df.where("page_id != original").drop("n_rows").distinct()
    )
    revisits_df = broadcast_if_small(revisits_df, MAX_BROADCAST_KEYS)
    return pages.join(revisits_df, ["page_id", "digest"], "left").drop("digest")


def _train_dictionary(pages: DataFrame, config: ArchiveConfig) -> bytes:
    """Train a Zstandard dictionary on a bounded sample; return empty bytes if it is too small."""
    hash_bucket = pmod(xxhash64("page_id", "url"), lit(max(pages.count(), 1)))
    html_prefix = left("html", lit(_SAMPLE_CHARS)).cast("binary").alias("html")
    sample_df = (
        pages.where(hash_bucket < _SAMPLE_PAGES)
        .select("page_id", "url", html_prefix)
        .limit(_SAMPLE_PAGES)
    )
    records = [
        _format_page_record(page, config) for page in sample_df.toArrow().to_pylist()
    ]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, records, k=1024, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _iter_rows(batches: Batches) -> Iterator[dict[str, Any]]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _format_page_record(page: dict[str, Any], config: ArchiveConfig) -> bytes:
    payload = page["html"]
    original_id = page.get("original")
    record_id = PAGE_URN + (
        "" if page["page_id"] is None else quote(str(page["page_id"]), "")
    )
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": config.date,
        "WARC-Target-URI": quote(page["url"] or record_id, _URL_PUNCTUATION),
        "WARC-Payload-Digest": base32_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if original_id is None:
        return format_record(fields, http_header + payload)
    fields["WARC-Profile"] = _REVISIT_PROFILE
    fields["WARC-Refers-To"] = f"<{PAGE_URN}{quote(str(original_id), '')}>"
    return format_record(fields, http_header)


def _build_archives(
    records: Iterable[bytes], dictionary: bytes, config: ArchiveConfig
) -> Iterator[bytes]:
    """Compress each record as a frame, rolling over to a new archive at the target size."""
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(config.level, zstd_dict, write_checksum=True)
    dictionary_frame = (
        warc_records.build_dictionary_frame(dictionary) if dictionary else b""
    )
    frames = bytearray()
    for record in records:
        frames += compressor.compress(record)
        if len(frames) >= config.archive_bytes:
            yield dictionary_frame + frames
            frames.clear()
    if frames:
        yield dictionary_frame + frames


def _rename_archive_files(spark: SparkSession, folder: str) -> None:
    """Change the extension of non-empty part files from ``.txt`` to ``.warc.zst``."""
    file_system, pattern = resolve_hadoop_path(spark, f"{folder}/part-*.txt")

    def rename_file(status: Any) -> None:
        _, target = resolve_hadoop_path(
            spark, status.getPath().toString().removesuffix(".txt") + ".warc.zst"
        )
        if status.getLen() and not file_system.rename(status.getPath(), target):
            raise OSError(f"Could not create {target.toString()}")

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(rename_file, list(file_system.globStatus(pattern))))
