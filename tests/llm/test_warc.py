"""Tests for WARC round trips and error handling, using deliberately corrupted archives."""

import base64
import hashlib
import io
import struct

import pytest
import zstandard
from pyspark.errors import PythonException

from farflung.frames import create_small_dataframe
from farflung.llm import queries, warc
from farflung.llm.warc import ArchiveConfig, read_archives, write_archives
from farflung.llm.warc_records import base32_digest, format_record, read_records
from farflung.sources.tables import read_table
from tests.llm import plainly

PAGES_SCHEMA = "page_id bigint, url string, html string"
RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\n"
    b"WARC-Date: 2020-01-01T00:00:00Z\r\nNote: folded\r\n  line\r\nWARC-Block-Digest: md5:%b\r\n"
    b"Content-Length: 6\r\n\r\na\r\n\r\nb\r\n\r\n"
) % hashlib.md5(b"a\r\n\r\nb").hexdigest().encode()
ZSTD_FRAME = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)


def reference_listing(pages):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        duplicate_ids = [
            n
            for n, _, other in pages
            if (other or "") == (html or "") and None not in (n, page_id)
        ]
        original_id = min(duplicate_ids, default=page_id)
        type_and_original = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *type_and_original


def read_record_errors(archive: bytes) -> list:
    return [record.get("error") for record in read_records(io.BytesIO(archive))]


def test_round_trip_handles_edge_cases_and_many_duplicates(spark):
    pages = [
        (5, None, None),
        (-4, "", ""),
        (6, "a b\r\nWARC-Type: x", "é\r\n\r\nWARC/1.1\r\n\0"),
    ]
    pages += [
        (7, "u", "long " * 500_000),
        (7, "u", "long " * 500_000),
        (None, "u", "copy"),
    ]
    pages += [(2**40 - n, "u", "copy") for n in range(200)]
    pages_df = create_small_dataframe(
        spark,
        [(*page, 0, 0) for page in pages],
        f"{PAGES_SCHEMA}, digest int, original int",
    )
    listing_df = queries.archive_round_trip(spark, {"pages": pages_df.repartition(3)})

    assert sorted(map(str, map(tuple, listing_df.collect()))) == sorted(
        map(str, reference_listing(pages))
    )
    assert (
        queries.archive_round_trip(spark, {"pages": pages_df.limit(0)}).collect() == []
    )


@pytest.mark.parametrize(
    "loaded_bytes", [warc.MAX_LOADED_BYTES, 0], ids=["loaded", "streamed"]
)
def test_pages_round_trip_across_multiple_archives(
    spark, datasets, tmp_path, monkeypatch, loaded_bytes
):
    monkeypatch.setattr(warc, "MAX_LOADED_BYTES", loaded_bytes)
    folder = tmp_path / "my archives"
    pages_df = read_table(spark, datasets["medium"], "pages")
    write_archives(pages_df, str(folder), ArchiveConfig(archive_bytes=100_000))
    records = read_archives(spark, str(folder)).collect()

    actual = sorted(
        (row.headers["warc-target-uri"], row.payload.decode()) for row in records
    )
    assert actual == sorted(plainly.table(datasets["medium"], "pages", "url", "html"))
    assert len(list(folder.glob("*.warc.zst"))) > 2
    for row in records[::25]:
        archive = (folder / row.path.rpartition("/")[2]).read_bytes()
        magic, size = struct.unpack_from("<II", archive)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + size])
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            archive[row.offset :]
        )
        assert magic == 0x184D2A5D
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            row.payload + b"\r\n\r\n"
        )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = [(n, "u", html) for n, html in enumerate(["ab", "ab", "éa", "éa"])]
    write_archives(
        create_small_dataframe(spark, pages, PAGES_SCHEMA),
        str(tmp_path / "a"),
        ArchiveConfig(min_revisit_bytes=3),
    )
    record_types = [
        row.headers["warc-type"]
        for row in read_archives(spark, str(tmp_path / "a")).collect()
    ]
    assert sorted(record_types) == ["response"] * 3 + ["revisit"]


def test_reads_uncompressed_dictionary_extension_frames_and_unknown_content_size():
    dictionary = zstandard.ZstdCompressionDict(RECORD)
    frame = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    ).compress(RECORD)
    extension = struct.pack("<II", 0x184D2A51, 3) + b"any"
    archive = (
        struct.pack("<II", 0x184D2A5D, len(RECORD)) + RECORD + frame + extension + frame
    )
    first, second = read_records(io.BytesIO(archive))

    assert (first["payload"], first["headers"]["note"]) == (
        b"a\r\n\r\nb",
        "folded line",
    )
    assert second == first | {"offset": len(archive) - len(frame)}
    assert read_record_errors(frame) != [None]
    assert read_record_errors(b"") == []


@pytest.mark.parametrize(
    ("record", "problem"),
    [
        (RECORD.replace(b"WARC/1.0", b"WARC/9.0"), "not a WARC"),
        (RECORD.replace(b"WARC-Date", b"Date"), "warc-date is missing"),
        (RECORD.replace(b"Note:", b"Note"), "no colon"),
        (RECORD.replace(b"Length: 6", b"Length: 5"), "content-length is 5"),
        (RECORD.replace(b"\nb\r", b"\nc\r"), "digest does not match"),
        (RECORD[:-1], "blank line"),
        (RECORD * 2, "content-length is 6"),
    ],
    ids=range(7),
)
def test_reader_continues_after_malformed_record(record, problem):
    before, error, after = read_record_errors(
        ZSTD_FRAME + zstandard.compress(record) + ZSTD_FRAME
    )
    assert before is None and after is None and problem in error


def test_reports_corrupt_and_truncated_frames():
    assert [
        bool(error)
        for error in read_record_errors(ZSTD_FRAME[:-4] + bytes(4) + ZSTD_FRAME)
    ] == [True, False]
    assert read_record_errors(ZSTD_FRAME + b"junk" + ZSTD_FRAME) == [
        None,
        "no Zstandard frame starts here",
    ]
    for length in range(1, len(ZSTD_FRAME)):
        assert [
            bool(error)
            for error in read_record_errors(ZSTD_FRAME + ZSTD_FRAME[:length])
        ] == [False, True]


def test_truncated_archive_fails_job_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes(ZSTD_FRAME + ZSTD_FRAME[:20])
    assert read_archives(spark, str(tmp_path), strict=False).select(
        "offset", "error"
    ).collect() == [
        (0, None),
        (len(ZSTD_FRAME), "the archive ends within a frame"),
    ]
    with pytest.raises(PythonException, match="cut.warc.zst"):
        read_archives(spark, str(tmp_path)).collect()


def read_response(block: bytes, extra_headers: dict[str, str]) -> dict:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": "<urn:x:1>",
        "WARC-Date": "2020-01-01T00:00:00Z",
        "Content-Type": "application/http; msgtype=response",
    }
    frame = zstandard.compress(format_record(headers | extra_headers, block))
    (record,) = read_records(io.BytesIO(frame))
    return record


@pytest.mark.parametrize("blank_line", [b"\r\n\r\n", b"\n\n", b"\r\n\n", b"\n\r\n"])
def test_http_header_ends_at_blank_line_with_any_line_ending(blank_line):
    payload = b"\none\r\n\r\ntwo\n\nthree"
    digest = {"WARC-Payload-Digest": base32_digest(payload)}
    record = read_response(b"HTTP/1.0 200 OK" + blank_line + payload, digest)
    assert (record.get("http_header"), record.get("payload")) == (
        "HTTP/1.0 200 OK",
        payload,
    )


@pytest.mark.parametrize(
    "encode", [base64.b16encode, base64.b32encode, base64.b64encode]
)
@pytest.mark.parametrize("label", ["sha1", "SHA-1", "sha-256"])
def test_verifies_digests_across_algorithms_and_encodings(label, encode):
    value = encode(hashlib.new(label, b"right").digest()).decode()
    digest = {"WARC-Payload-Digest": f"{label}:{value}"}
    valid, invalid = (
        read_response(b"HTTP/1.0\r\n\r\n" + p, digest) for p in (b"right", b"wrong")
    )
    assert (valid.get("error"), invalid.get("error")) == (
        None,
        "warc-payload-digest does not match",
    )


def test_merges_repeated_headers_and_rejects_conflicting_content_lengths():
    def frame_with_headers(lines: bytes) -> bytes:
        return zstandard.compress(RECORD.replace(b"Note:", lines + b"Note:"))

    frame = frame_with_headers(
        b"WARC-Concurrent-To: <urn:x:2>\r\nWARC-Concurrent-To: <urn:x:3>\r\n"
    )
    (record,) = read_records(io.BytesIO(frame))
    assert record["headers"]["warc-concurrent-to"] == "<urn:x:2>, <urn:x:3>"
    assert read_record_errors(frame_with_headers(b"Content-Length: 6\r\n")) == [None]
    assert read_record_errors(frame_with_headers(b"Content-Length: 7\r\n")) == [
        "content-length is 7, 6, not 6"
    ]
