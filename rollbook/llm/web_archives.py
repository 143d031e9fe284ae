"""Write pages to ZIP-packaged web archives (WACZ) and read their records in place.

A WACZ package stores WARC files without additional compression, alongside CDXJ indexes that give
the offset and length of every record. One task reads only a package's ZIP directory and indexes,
then any number of tasks read byte ranges from it. Packages are never extracted.

Tasks open files through ``pyarrow.fs``, which supports shared mounts, HDFS and object stores.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain
from posixpath import basename
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    count,
    floor,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    nullif,
    regexp_extract,
    sha1,
    struct,
    substring,
    translate,
    when,
)

from rollbook.llm import arrays, tasks
from rollbook.llm.warc import Record, format_record, parse_records
from rollbook.llm.zip_directory import STORED, ArchiveError, Member, list_members
from rollbook.operators.joins import lookup_join
from rollbook.operators.skew import get_shuffle_parallelism
from rollbook.sources import files

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_WARC_FILENAME = "data.warc.gz"
_PLACEHOLDER_URL = "about:invalid"
_BATCH_ROWS = 1 << 12
_BATCH_BYTES = 1 << 22
_STRING_MAP = pa.map_(pa.string(), pa.string())
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_HOST_AND_PATH = re.compile(r"(?:\w+://)?(?:www\.)?([^/?#]*)([^#]*)")

# The RFC 4648 base32 alphabet and the corresponding radix-32 digits.
_BASE32 = "abcdefghijklmnopqrstuvwxyz234567"
_BASE32_HEX = "0123456789abcdefghijklmnopqrstuv"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 26,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row and return the ``archive`` paths.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as the response, and the others as revisits that refer to it. Archives get unique names,
    so nothing is overwritten. A failed task may leave an orphaned file, so use the returned paths
    instead of listing the folder.

    Null HTML is treated as empty. Spaces and control characters in URLs are percent-encoded.
    Duplicate rows produce duplicate records of the same type, and null ids sort first. Each page is
    a single record regardless of size. Empty input writes no archives.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    rows = pages.select(
        "page_id", make_valid_utf8("url").alias("url"), payload.alias("payload")
    )
    rows = rows.withColumn("key", tasks.content_hash("payload"))
    candidates = rows.filter(F.length("payload") >= min_revisit_bytes)
    candidates = tasks.settle(candidates.select("key", "page_id"))
    payload_counts = candidates.groupBy("key").agg(
        F.max("page_id").alias("refers_to"), count("*").alias("n")
    )
    responses = tasks.settle(payload_counts.filter(col("n") > 1).dropna().drop("n"))

    # Include the page id in the join key to avoid skew from many copies of the same payload.
    join_key = struct("key", "page_id").alias("page")
    revisits = (
        lookup_join(candidates, responses, "key", "inner")
        .filter(~col("page_id").eqNullSafe(col("refers_to")))
        .select(join_key, "refers_to")
    )
    rows = rows.select("*", join_key).join(
        tasks.settle(revisits.distinct()), "page", "left"
    )
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    write_fn = partial(
        _write_partition,
        files.qualify_path(pages.sparkSession, folder),
        capture_time,
        archive_bytes,
    )
    return tasks.settle(
        tasks.map_partitions(rows.drop("key", "page"), write_fn, "archive string")
    )


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the WACZ and ZIP files under ``folder`` as ``archive`` paths."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    archive_files = reader.option("pathGlobFilter", "*.{wacz,zip}").load(folder)
    return archive_files.select(col("path").alias("archive"))


def locate_records(archives: DataFrame) -> DataFrame:
    """Return record locations: ``archive``, ``offset``, ``length``, ``gzipped`` and ``url``.

    Filter the result to read a subset of pages. Unindexed byte ranges, including entire WARC files,
    are returned with a null ``url``. Raises ``ArchiveError`` if a package is corrupt or a WARC file
    is compressed at the ZIP level, which prevents byte-range reads.
    """

    def iter_location_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tasks.Columns]:
        column_names = "archive", "offset", "length", "gzipped", "url"
        paths = (path for batch in batches for path in batch["archive"].to_pylist())
        for rows in batched(
            chain.from_iterable(map(_iter_record_locations, paths)), _BATCH_ROWS
        ):
            yield dict(zip(column_names, map(list, zip(*rows))))

    paths = (
        archives.select("archive")
        .dropna()
        .repartition(get_shuffle_parallelism(archives.sparkSession))
    )
    schema = "archive string, offset bigint, length bigint, gzipped boolean, url string"
    return tasks.map_partitions(paths, iter_location_batches, schema)


def read_records(locations: DataFrame, range_bytes: int = 1 << 20) -> DataFrame:
    """Read the ``headers``, ``http_status``, ``http_headers`` and ``payload`` of located records.

    Adjacent records are coalesced into reads of about ``range_bytes``. Header names are lowercased.
    Payloads are returned as sent, with any content or transfer encoding intact.
    """
    range_key = struct(
        "archive", "gzipped", floor(col("offset") / range_bytes).alias("number")
    )
    ranges = (
        locations.repartition(
            get_shuffle_parallelism(locations.sparkSession), range_key
        )
        .groupBy(range_key.alias("stretch"))
        .agg(collect_list(struct("offset", "length")).alias("records"))
        .select(
            "stretch.archive", "stretch.gzipped", "records.offset", "records.length"
        )
    )
    schema = "headers map<string, string>, http_status int, http_headers map<string, string>, "
    return tasks.map_partitions(ranges, _read_partition, schema + "payload binary")


def extract_pages(records: DataFrame) -> DataFrame:
    """Convert response and revisit records to page rows.

    ``payload_bytes`` and the SHA-1 ``payload_digest`` describe the full payload, even for revisits,
    which do not store it. The digest is lowercase hex, or null for a revisit that declares no
    SHA-1. For a revisit, ``refers_to`` and ``response_id`` are the ``page_id`` and record id of the
    original response; each is null if the corresponding header is missing.
    """
    get_header = col("headers").getItem
    record_type = col("headers")["warc-type"]
    payload = when(record_type == "response", col("payload"))
    declared_bytes = col("http_headers")["content-length"].try_cast("long")
    declared_digest = _sha1_to_hex(get_header("warc-payload-digest"))
    record_id = when(record_type == "response", get_header("warc-record-id"))
    return records.filter(record_type.isin("response", "revisit")).select(
        get_header("warc-page-id").try_cast("long").alias("page_id"),
        nullif(get_header("warc-target-uri"), lit(_PLACEHOLDER_URL)).alias("url"),
        coalesce(F.length(payload), declared_bytes).alias("payload_bytes"),
        coalesce(sha1(payload), declared_digest).alias("payload_digest"),
        record_type.alias("record_type"),
        get_header("warc-refers-to-page-id").try_cast("long").alias("refers_to"),
        record_id.otherwise(get_header("warc-refers-to")).alias("response_id"),
        payload.alias("payload"),
    )


def resolve_revisits(pages: DataFrame) -> DataFrame:
    """Fill in the ``payload`` of each revisit whose response is in the ``extract_pages`` output.

    A revisit without a ``response_id`` is matched to a response by payload digest.
    """
    pages = tasks.settle(pages)
    responses = pages.filter(col("record_type") == "response")
    payloads = responses.select("response_id", "payload").dropDuplicates(
        ["response_id"]
    )
    digest_lookup = responses.groupBy("payload_digest").agg(
        F.min("response_id").alias("holder")
    )
    revisits = pages.filter(col("record_type") == "revisit").drop("payload")
    revisits = (
        lookup_join(revisits, tasks.settle(digest_lookup), "payload_digest")
        .withColumn("response_id", coalesce("response_id", "holder"))
        .drop("holder")
    )
    return responses.unionByName(
        lookup_join(revisits, tasks.settle(payloads), "response_id")
    )


def _sha1_to_hex(digest_header: Column) -> Column:
    """Convert ``sha1:<value>`` to hex, or null if invalid. Most crawlers write it in base32."""
    value = regexp_extract(
        lower(digest_header), r"^sha-?1:([0-9a-f]{40}|[a-z2-7]{32})$", 1
    )
    digits = translate(value, _BASE32, _BASE32_HEX)
    # Convert 40 bits at a time: eight base32 digits map to ten hex digits.
    hex_chunks = (
        lpad(conv(substring(digits, pos, 8), 32, 16), 10, "0")
        for pos in range(1, 32, 8)
    )
    return when(F.length(value) == 40, value).when(
        value != "", lower(concat(*hex_chunks))
    )


def _resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )


def _write_partition(
    folder: str, captured_at: datetime, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    pages = (
        page
        for batch in batches
        for row_slice in tasks.iter_text_slices(batch["payload"])
        for page in batch[row_slice].to_pylist()
    )
    for first_page in pages:
        path = f"{folder}/pages-{uuid.uuid4().hex}.wacz"
        file_system, fs_path = _resolve_file_system(path)
        file_system.create_dir(fs_path.rpartition("/")[0])
        with file_system.open_output_stream(
            fs_path, buffer_size=_BATCH_BYTES
        ) as stream:
            with zipfile.ZipFile(stream, "w") as package:
                _write_package(package, chain([first_page], pages), captured_at, limit)
        yield {"archive": [path]}


def _write_package(
    package: zipfile.ZipFile, pages: Iterator[dict], captured_at: datetime, limit: int
) -> None:
    """Write pages until ``limit`` bytes is reached, then add the index, page list and manifest."""
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    index_lines = []
    page_lines = ['{"format": "json-pages-1.0"}\n']
    checksum = hashlib.sha256()
    offset = 0
    with package.open(f"archive/{_WARC_FILENAME}", "w", force_zip64=True) as warc_file:
        for page in pages:
            url = _PLACEHOLDER_URL if page["url"] is None else page["url"]
            url = _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url)
            record = zlib.compress(
                _format_page_record(page, url, date), 1, 16 + zlib.MAX_WBITS
            )
            warc_file.write(record)
            checksum.update(record)
            index_entry = {
                "url": url,
                "filename": _WARC_FILENAME,
                "offset": offset,
                "length": len(record),
            }
            index_lines.append(
                f"{_surt_key(url)} {timestamp} {json.dumps(index_entry)}\n"
            )
            page_lines.append(json.dumps({"url": url, "ts": date}) + "\n")
            offset += len(record)
            if (limit := limit - len(record) - len(index_lines[-1])) <= 0:
                break

    resources = [(f"archive/{_WARC_FILENAME}", checksum, offset)]
    for path, lines in {
        "indexes/index.cdxj": sorted(index_lines),
        "pages/pages.jsonl": page_lines,
    }.items():
        content = "".join(lines).encode()
        package.writestr(path, content, zipfile.ZIP_DEFLATED, compresslevel=1)
        resources.append((path, hashlib.sha256(content), len(content)))
    manifest_entries = [
        {
            "name": basename(path),
            "path": path,
            "hash": f"sha256:{sha.hexdigest()}",
            "bytes": size,
        }
        for path, sha, size in resources
    ]
    manifest = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": manifest_entries,
    }
    package.writestr("datapackage.json", json.dumps(manifest))


def _format_page_record(page: dict, url: str, date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"

    payload = page["payload"]
    refers_to = page["refers_to"]
    digest = hashlib.sha1(payload).hexdigest()
    http_head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_head += b"Content-Length: %d\r\n\r\n" % len(payload)
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        return format_record(headers, http_head + payload)
    headers["WARC-Profile"] = REVISIT_PROFILE
    headers["WARC-Refers-To"] = make_record_id(refers_to)
    headers["WARC-Refers-To-Page-ID"] = refers_to
    return format_record(headers, http_head)


def _surt_key(url: str) -> str:
    """Return the URL in SURT form (host labels reversed), used as the index sort key."""
    host, path = _HOST_AND_PATH.match(url.lower()).groups()
    return f"{','.join(reversed(host.split('.')))}){path or '/'}"


def _iter_record_locations(
    path: str,
) -> Iterator[tuple[str, int, int, bool, str | None]]:
    file_system, fs_path = _resolve_file_system(path)
    with file_system.open_input_file(fs_path) as file:
        members = list_members(file)
        locations_by_file: dict[str, dict[int, tuple[int, str | None]]] = {}
        for index in (m for m in members if re.search(r"\.cdxj?(\.gz)?$", m.name)):
            for entry in _read_index_entries(file, index):
                locations = locations_by_file.setdefault(
                    basename(entry["filename"]), {}
                )
                locations[int(entry["offset"])] = int(entry["length"]), entry.get("url")

        for member in (m for m in members if re.search(r"\.warc(\.gz)?$", m.name)):
            if member.method != STORED:
                raise ArchiveError(f"{member.name} of {path} is compressed as a whole.")
            base_offset, gzipped = member.data_offset(file), member.name.endswith(".gz")
            locations, prev_end = (
                sorted(locations_by_file.get(basename(member.name), {}).items()),
                0,
            )
            for offset, (length, url) in [*locations, (member.stored_bytes, (0, None))]:
                if offset < prev_end:
                    raise ArchiveError(
                        f"The index of {path} does not fit {member.name}."
                    )
                if offset > prev_end:
                    yield path, base_offset + prev_end, offset - prev_end, gzipped, None
                if length:
                    yield path, base_offset + offset, length, gzipped, url
                prev_end = offset + length


def _read_index_entries(file: pa.NativeFile, index: Member) -> Iterator[dict]:
    """Yield the JSON object from each CDXJ line, skipping metadata lines and lines without one."""
    lines = io.BufferedReader(_ChunkReader(index.chunks(file)))
    for line in gzip.GzipFile(fileobj=lines) if index.name.endswith(".gz") else lines:
        _, brace, rest = line.partition(b" {")
        if brace and not line.startswith(b"!meta "):
            yield json.loads(brace + rest)


class _ChunkReader(io.RawIOBase):
    """Read-only file-like wrapper around an iterable of byte chunks."""

    def __init__(self, chunks: Iterable[bytes]):
        self._chunks = filter(None, chunks)
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if bytes_read := self._current.readinto(buffer):
            return bytes_read
        self._current = io.BytesIO(next(self._chunks, b""))
        return self._current.readinto(buffer)


def _read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
    pending, pending_bytes = [], 0
    for batch in batches:
        for row_idx in range(len(batch)):
            for record in _read_archive_records(
                **batch[row_idx : row_idx + 1].to_pylist()[0]
            ):
                pending.append(record)
                pending_bytes += len(record.payload)
                if pending_bytes >= _BATCH_BYTES or len(pending) >= _BATCH_ROWS:
                    yield _records_to_columns(pending)
                    pending, pending_bytes = [], 0
    if pending:
        yield _records_to_columns(pending)


def _read_archive_records(
    archive: str, gzipped: bool, offset: list[int], length: list[int]
) -> Iterator[Record]:
    starts = np.array(offset)
    _, starts, ends = arrays.merge_spans(np.zeros_like(starts), starts, starts + length)
    file_system, fs_path = _resolve_file_system(archive)
    with file_system.open_input_file(fs_path) as file:
        for start, end in zip(starts.tolist(), ends.tolist()):
            chunks = iter(
                partial(file.get_stream(start, end - start).read, _BATCH_BYTES), b""
            )
            stream = io.BufferedReader(_ChunkReader(chunks))
            yield from parse_records(
                gzip.GzipFile(fileobj=stream) if gzipped else stream
            )


def _records_to_columns(records: list[Record]) -> tasks.Columns:
    types = _STRING_MAP, pa.int32(), _STRING_MAP, pa.binary()
    return dict(zip(Record._fields, map(pa.array, zip(*records), types)))
