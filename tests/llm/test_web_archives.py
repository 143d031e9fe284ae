"""Tests for web archives: lossless round trips and reading ZIP files built by the standard library.

All pages and URLs are synthetic, and some files are deliberately corrupted.
"""

from __future__ import annotations

import gzip
import io
import json
import zipfile
from base64 import b32encode
from collections import Counter
from hashlib import sha1, sha256
from unittest import mock

import pyarrow as pa
import pytest

from rollbook.llm import queries
from rollbook.llm import web_archives as archives
from rollbook.llm.warc import format_record, parse_records
from rollbook.llm.zip_directory import ArchiveError, list_members
from tests.helpers import row_multiset, make_df, listed
from tests.llm.corpus import (
    edge_case_rows,
    random_text,
    stored,
    with_conflicting_columns,
)

RECORD_METADATA_COLUMNS = "page_id payload_bytes payload_digest record_type refers_to"


def pages(rows):
    return with_conflicting_columns(
        make_df("page_id bigint, url string, html string", rows)
    )


def expected_record_metadata(rows) -> Counter:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    result = Counter()
    for page_id, payload in payloads:
        max_id = max(
            (i for i, other in payloads if other == payload and i is not None),
            default=None,
        )
        type_and_ref = (
            ("revisit", max_id)
            if len(payload) >= 1000 and max_id != page_id
            else ("response", None)
        )
        result[page_id, len(payload), sha1(payload).hexdigest(), *type_and_ref] += 1
    return result


def resource(url: str, content: bytes) -> bytes:
    return format_record({"WARC-Type": "resource", "WARC-Target-URI": url}, content)


def test_pages_round_trip_losslessly(as_if_large, tmp_path):
    large_html = "é" * 500
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    texts = [
        *edge_case_rows(),
        (None, large_html),
        (1, "x" * 999),
        (2, "x" * 999),
        (3, warc_like_html),
    ]
    texts += [(n, large_html) for n in (*range(10, 40), 39, 10)]
    texts += [(n, random_text(n, 300)) for n in range(50, 90)]
    rows = [
        (i, None if i == 3 else f"http://example.org/é/{i}", html) for i, html in texts
    ]
    archives_df = archives.write_archives(
        pages(rows), f"{tmp_path}/a b", archive_bytes=20_000
    )
    pages_df = archives.extract_pages(
        archives.read_records(archives.locate_records(archives_df), 4096)
    )
    assert archives_df.count() > 2 and row_multiset(
        pages_df, RECORD_METADATA_COLUMNS
    ) == expected_record_metadata(rows)
    expected = Counter((i, url, (html or "").encode()) for i, url, html in rows)
    assert (
        row_multiset(archives.resolve_revisits(pages_df), "page_id url payload")
        == expected
    )


def test_wacz_package_is_readable_by_standard_tools(tmp_path):
    archives.write_archives(
        pages([(1, "http://example.org/a b\r\nX: y", "<p>")]), str(tmp_path)
    )
    with zipfile.ZipFile(next(tmp_path.glob("*.wacz"))) as package:
        for entry in json.loads(package.read("datapackage.json"))["resources"]:
            assert (
                entry["hash"]
                == f"sha256:{sha256(package.read(entry['path'])).hexdigest()}"
            )
        assert package.read("indexes/index.cdxj").startswith(
            b"org,example)/a%20b%0d%0ax:%20y 2"
        )
        record = gzip.decompress(package.read("archive/data.warc.gz"))
    assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
        b"\r\n\r\n<p>\r\n\r\n"
    )


def test_empty_input_produces_no_archives(tmp_path):
    archives_df = archives.write_archives(pages([]), str(tmp_path))
    assert archives.read_records(archives.locate_records(archives_df)).collect() == []


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 10], ids=["plain", "zip64"])
def test_parses_zip_central_directory(limit):
    buffer = io.BytesIO()
    expected = {"é/first": b"a" * 100, "empty": b"", "last": b"bc" * 99_000}
    with (
        mock.patch("zipfile.ZIP64_LIMIT", limit),
        zipfile.ZipFile(buffer, "w") as package,
    ):
        package.comment = b"PK\x05\x06 only looks like the end of a directory"
        for name, data in expected.items():
            package.writestr(
                name, data, zipfile.ZIP_DEFLATED if name == "last" else None
            )
    assert (b"PK\x06\x06" in buffer.getvalue()) == (limit == 10)
    file = pa.BufferReader(buffer.getvalue())
    assert {
        member.name: b"".join(member.chunks(file)) for member in list_members(file)
    } == expected
    with pytest.raises(ArchiveError, match="cut off"):
        list_members(pa.BufferReader(buffer.getvalue()[:-60]))


def test_skips_filtered_records_and_reads_unindexed_records(spark, tmp_path):
    parts = [
        gzip.compress(resource("a", b"1")),
        b"damaged",
        gzip.compress(resource("c", b"3")),
    ]
    entries = [
        {
            "url": "a",
            "filename": "x.warc.gz",
            "offset": "0",
            "length": str(len(parts[0])),
        },
        {
            "url": "b",
            "filename": "x.warc.gz",
            "offset": len(parts[0]),
            "length": len(parts[1]),
        },
    ]
    index = "".join(f"key 2026 {json.dumps(entry)}\n" for entry in entries)
    with zipfile.ZipFile(tmp_path / "foreign.zip", "w") as package:
        package.writestr("archive/x.warc.gz", b"".join(parts))
        package.writestr(
            "archive/plain.warc", resource("d", b"4") + resource("e", b"5")
        )
        package.writestr("indexes/index.cdx.gz", gzip.compress(index.encode()))
    locations_df = archives.locate_records(archives.find_archives(spark, str(tmp_path)))
    records_df = archives.read_records(locations_df.filter("url IS DISTINCT FROM 'b'"))
    assert sorted(listed(records_df, "payload")) == [(b"1",), (b"3",), (b"4",), (b"5",)]


def test_resolves_third_party_revisit_records_by_payload_digest(spark, tmp_path):
    def make_record(
        record_type: str, url: str, digest: str, payload: bytes = b""
    ) -> bytes:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": f"<urn:{url}>",
            "WARC-Target-URI": url,
        }
        return format_record(headers | {"WARC-Payload-Digest": digest}, payload)

    records = [make_record("revisit", "other", f"sha256:{sha256(b'0').hexdigest()}")]
    expected = Counter([("other", None, None)])
    for number in range(40):
        payload = str(number).encode()
        digest = sha1(payload).digest()
        base32_digest = f"sha1:{b32encode(digest).decode()}"
        hex_digest = f"SHA-1:{digest.hex().upper()}"
        records.append(make_record("response", f"a{number}", base32_digest, payload))
        records.append(make_record("revisit", f"b{number}", base32_digest))
        records.append(make_record("revisit", f"c{number}", hex_digest))
        expected.update(
            (f"{letter}{number}", digest.hex(), payload) for letter in "abc"
        )
    with zipfile.ZipFile(tmp_path / "foreign.zip", "w") as package:
        package.writestr("archive/plain.warc", b"".join(records))
    locations_df = archives.locate_records(archives.find_archives(spark, str(tmp_path)))
    resolved_df = archives.resolve_revisits(
        archives.extract_pages(archives.read_records(locations_df))
    )
    assert row_multiset(resolved_df, "url payload_digest payload") == expected


def test_parser_unfolds_headers_and_rejects_corrupt_records():
    record = b"WARC/1.0\r\nA: one\r\n two\r\nB: x\r\nb: y\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    (parsed,) = parse_records(io.BytesIO(record))
    assert (parsed.headers["a"], parsed.headers["b"], parsed.payload) == (
        "one two",
        "x, y",
        b"abc",
    )
    for corrupt_record in (record[:-6], record[3:]):
        with pytest.raises(ArchiveError):
            list(parse_records(io.BytesIO(corrupt_record)))


def test_round_trip_query_returns_metadata_for_every_page(spark, data_dir):
    rows = stored(data_dir, "pages", "page_id url html")
    assert row_multiset(
        queries.archive_round_trip(spark, data_dir)
    ) == expected_record_metadata(rows)
