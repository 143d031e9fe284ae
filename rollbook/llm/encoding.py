"""Compute token ids and character spans for full texts using a ``tokenizers`` tokenizer file.

The library encodes about 1 MB per second per core, mostly re-encoding words it has already seen.
If a tokenizer pre-tokenizes with a known pattern, pre-splitting the text wherever that pattern
always splits does not change the tokens. The resulting segments are encoded once per worker and
cached. All other tokenizers receive each text unsplit.
"""

from __future__ import annotations

import json
import os
import re
from functools import cache, lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rollbook.llm import arrays
from rollbook.llm.texts import Characters

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_MAX_CACHED_TOKENS = 7_000_000
_BYTES_PER_CALL = 1 << 15

# Normalizer and pre-tokenizer steps for which pre-splitting does not change the tokens.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_NEUTRAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)

# Character classes. _SIGN covers ASCII digits and punctuation; _WIDE_SPACE covers characters other
# than ASCII whitespace that some patterns treat as whitespace.
_OTHER, _LETTER, _SIGN, _SPACE, _WIDE_SPACE = range(5)


def read_tokenizer(filename: str, directory: str | None = None) -> str:
    """Read a tokenizer file, by default from the directory set in ``TOKENIZER_DIR``.

    Operators ship the contents with their tasks, so executors do not need the file.
    """
    return Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], filename).read_text(
        encoding="utf-8"
    )


class Tokens:
    """Tokens for a batch of texts. Spans are character offsets from the start of the batch."""

    def __init__(
        self,
        table: np.ndarray,
        rows: np.ndarray,
        split_offsets: np.ndarray,
        counts: np.ndarray,
    ):
        self._table = table
        self._rows = rows
        self._cuts = split_offsets
        self._counts = counts

    def ids(self) -> np.ndarray:
        """Return the id of each token."""
        return self._table[0].take(self._rows)

    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return token start and end offsets. Tokens that share a character all include it."""
        segment_starts = np.repeat(self._cuts[:-1], self._counts)
        return segment_starts + self._table[1].take(
            self._rows
        ), segment_starts + self._table[2].take(self._rows)

    def bounds(self, texts: Characters) -> np.ndarray:
        """Return the token offsets that delimit each text."""
        return arrays.lengths_to_offsets(self._counts)[
            np.searchsorted(self._cuts, texts.bounds)
        ]


class Encoder:
    """A tokenizer wrapper that caches encoded segments, without special tokens or truncation.

    Spans triple the memory per token, so they are stored only if ``with_spans`` is set.
    """

    def __init__(self, definition: str, with_spans: bool):
        self._with_spans = with_spans
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._may_cut = _supports_presplitting(config)
        self._added = [token["content"].encode() for token in config["added_tokens"]]
        self._forget()

    def encode(self, texts: Characters) -> Tokens:
        """Encode a batch, producing the same tokens as encoding each text unsplit."""
        if (
            self._bounds[-1] + len(self._pieces) > _MAX_CACHED_TOKENS
            or not self._may_cut
        ):
            self._forget()
        split_offsets = self._cuts(texts)
        segments = arrays.pack_binary(
            texts.data, texts.byte_at[split_offsets]
        ).dictionary_encode()
        # Arrow hashes the value set, so use the batch's few segments as the build side.
        batch_indices = pc.index_in(self._pieces, segments.dictionary)
        cache_indices = np.full(len(segments.dictionary), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        )
        is_cache_miss = cache_indices < 0
        cache_indices[is_cache_miss] = self._learn(
            segments.dictionary.filter(is_cache_miss)
        )

        token_starts = self._bounds[cache_indices]
        segment_ids = segments.indices.to_numpy()
        counts = (self._bounds[cache_indices + 1] - token_starts)[segment_ids]
        return Tokens(
            self._table,
            arrays.concat_ranges(token_starts[segment_ids], counts),
            split_offsets,
            counts,
        )

    def _cuts(self, texts: Characters) -> np.ndarray:
        """Find split offsets before whitespace and between a letter and a ``_SIGN`` character.

        Added tokens are never split.
        """
        is_split = np.zeros(len(texts.points) + 1, bool)
        if self._may_cut:
            char_classes = _character_kinds().take(texts.points, mode="clip")
            before = char_classes[:-1]
            after = char_classes[1:]
            is_split[1:-1] = (before < _SPACE) & (after == _SPACE)
            is_split[1:-1] |= (before == _LETTER) & (after == _SIGN)
            content = texts.data.tobytes()
            for token in (token for token in self._added if token in content):
                for match in re.finditer(b"(?=(%s))" % re.escape(token), content):
                    start, end = np.searchsorted(texts.byte_at, match.span(1))
                    is_split[start + 1 : end] = False
        is_split[texts.bounds] = True
        return np.flatnonzero(is_split)

    def _learn(self, segments: pa.Array) -> np.ndarray:
        """Encode and cache new segments, and return their cache indices."""
        tables = [self._table]
        counts = np.zeros(len(segments), np.int64)
        for chunk in arrays.slice_by_size(
            pc.binary_length(segments).to_numpy(), _BYTES_PER_CALL
        ):
            words = (
                segments[chunk]
                .cast(pa.string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            rows = [np.array(encoding.ids, np.int32)]
            if self._with_spans:
                offsets = np.fromiter(chain.from_iterable(encoding.offsets), np.int32)
                rows += [offsets[::2], offsets[1::2]]
            tables.append(np.stack(rows))
            counts[chunk] = np.bincount(
                np.array(encoding.word_ids, int), minlength=len(words)
            )
        self._table = np.hstack(tables)
        self._bounds = np.append(self._bounds, self._bounds[-1] + np.cumsum(counts))
        self._pieces = pa.concat_arrays([self._pieces, segments])
        # Arrow's memory pool would otherwise retain every earlier, slightly shorter copy.
        pa.default_memory_pool().release_unused()
        return np.arange(len(self._pieces) - len(segments), len(self._pieces))

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.binary())
        self._bounds = np.zeros(1, np.int64)
        self._table = np.zeros((3 if self._with_spans else 1, 0), np.int32)


@lru_cache(maxsize=1)
def get_cached_encoder(definition: str, with_spans: bool = False) -> Encoder:
    """Return this worker's cached encoder, which is reused across tasks."""
    return Encoder(definition, with_spans)


@cache
def _character_kinds() -> np.ndarray:
    """Build the character class table, up to one code point past the last whitespace, U+3000."""
    characters = np.arange(0x3002, dtype=np.uint32).view("U1")
    char_classes = np.full(len(characters), _OTHER, np.uint8)
    char_classes[ord("!") : ord("~") + 1] = _SIGN
    # Latin, Greek and Cyrillic letters that stay alphabetic when lowercased (dotted I does not).
    char_classes[
        [code_point for code_point in range(0x500) if chr(code_point).lower().isalpha()]
    ] = _LETTER
    char_classes[np.char.isspace(characters)] = _WIDE_SPACE
    char_classes[list(b" \t\n\r")] = _SPACE
    return char_classes


def _supports_presplitting(config: dict) -> bool:
    def get_steps(section: str, sequence_key: str) -> list[dict]:
        return (
            config[section].get(sequence_key, [config[section]])
            if config[section]
            else []
        )

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    steps = get_steps("normalizer", "normalizers") + get_steps(
        "pre_tokenizer", "pretokenizers"
    )
    unsupported_flags = ("lstrip", "rstrip", "single_word", "normalized")
    return (
        any(matches_any(step, _SPLITTING_STEPS) for step in steps)
        and all(matches_any(step, _SPLITTING_STEPS + _NEUTRAL_STEPS) for step in steps)
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
        and not config["model"].get("dropout")
        and not config["post_processor"]
    )
