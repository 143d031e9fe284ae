"""Serialization and parsing of WARC 1.1 records (ISO 28500) and their embedded HTTP responses."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

from rollbook.llm.zip_directory import ArchiveError

_HTTP_HEAD = re.compile(
    rb"HTTP/[\d.]+ +(\d{3})[^\n]*\n((?:[^\r\n][^\n]*\n)*)(?:\r?\n)?"
)


class Record(NamedTuple):
    """A WARC record with lowercase header names. A non-HTTP record's payload is its whole block."""

    headers: dict[str, str]
    http_status: int | None
    http_headers: dict[str, str] | None
    payload: bytes


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding ``Content-Length`` and omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block)


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records in a stream. Blocks are read by length, so they may contain any bytes."""
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ArchiveError(f"A WARC record cannot start with {line[:40]!r}.")
        headers = _parse_fields(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        length = headers.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ArchiveError(
                f"The record {headers.get('warc-record-id')} is cut off."
            )
        is_http = headers.get("content-type", "").startswith("application/http")
        if is_http and (http_match := _HTTP_HEAD.match(block)):
            http_headers = _parse_fields(http_match[2].splitlines())
            yield Record(
                headers, int(http_match[1]), http_headers, block[http_match.end() :]
            )
        else:
            yield Record(headers, None, None, block)


def _parse_fields(lines: Iterable[bytes]) -> dict[str, str]:
    """Parse headers, unfolding continuation lines and joining repeated fields with commas."""
    fields, name = {}, None
    for line in (line.decode(errors="replace") for line in lines):
        if name and line.startswith((" ", "\t")):
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields
