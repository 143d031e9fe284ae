"""Language identification for whole texts and for spans within mixed-language texts.

A word is a run of letters in one script. The script narrows the candidates to the languages that
use it, which are then scored on the word's character n-grams. The Viterbi algorithm finds the best
label sequence for all words in a text, with a penalty for each language switch.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, desc, lit, struct

from rollbook.llm import arrays, tasks
from rollbook.llm.texts import Characters, find_class_runs

UNDETERMINED = "und"

# Unicode blocks of the major scripts. All other letters share one catch-all script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

MAX_LANGUAGES = 256

_OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
_COMBINING_MARK = 255
_NGRAM_SIZES = (1, 2, 3, 4)
_NGRAM_HASH_BITS = 17
_NUM_NGRAM_BUCKETS = 1 << _NGRAM_HASH_BITS
_NUM_FEATURES = _NUM_NGRAM_BUCKETS + _OTHER_SCRIPT + 1
_UNSEEN_SHARE = 0.01
_MIN_SCRIPT_SHARE = 0.02
_EXCLUDED_SCORE = -1e4
_SLICE_BYTES = 1 << 21
_SCORES_PER_SLICE = 1 << 24


@dataclass(frozen=True)
class LanguageModel:
    """Hashed character n-gram models, with languages ordered by descending document count."""

    languages: list[str]
    gram_scores: np.ndarray
    """The log probability of each hashed n-gram, by language."""
    written_in: np.ndarray
    """Whether a language uses a script, indexed by language and script."""

    def identify(
        self, text: Column | str = "text", switch_penalty: float = 12.0
    ) -> Column:
        """Return a struct column with the text's ``lang``, ``score`` and ``spans``.

        Each span has a ``lang`` and code point offsets ``start`` and ``end``. The text's language
        is the one with the most letters, with ties broken by order in ``languages``. The score,
        from 0 to 1, is its share of all letters times its posterior probability given the words
        labelled with it.

        Returns ``und`` and 0 if the text is null or has no letters, or if the model has no
        languages. Letters in a script that no language uses count toward no language, so a text
        with only such letters gets the first language and 0. Texts are never truncated.
        """
        return_type = (
            "struct<lang string, score double, "
            "spans array<struct<lang string, start bigint, end bigint>>>"
        )
        slice_bytes = min(
            _SLICE_BYTES, _SCORES_PER_SLICE // max(1, len(self.languages))
        )
        identify = partial(_identify_languages, self, switch_penalty)
        return tasks.make_text_udf(identify, return_type, slice_bytes)(
            tasks.sanitize_text(text)
        )


def fit_language_model(
    labelled_documents: DataFrame, documents_per_language: int = 50_000
) -> LanguageModel:
    """Fit a model on the rows where both ``text`` and ``lang`` are non-null.

    Languages with more than ``documents_per_language`` rows are downsampled to about that many by
    text hash. Rows are not deduplicated. If the training data has no letters, the model has no
    languages. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    rows = labelled_documents.select("lang", "text").dropna()
    doc_counts = (
        rows.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages.")
    languages = [row.lang for row in doc_counts]
    counts = np.zeros((len(languages), _NUM_FEATURES))
    if languages:
        sample_fractions = lit(
            [documents_per_language / row["count"] for row in doc_counts]
        )
        lang_idx = (array_position(lit(languages), col("lang")) - 1).cast("int")
        sample = rows.filter(tasks.draw("text") < sample_fractions[lang_idx])
        features = tasks.map_partitions(
            sample.select(
                lang_idx.alias("language"), tasks.sanitize_text().alias("text")
            ),
            _count_features,
            "feature bigint, count double",
        )
        totals = features.groupBy("feature").sum("count").toArrow()
        counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()

    nonempty_idx = np.flatnonzero(counts.any(axis=1))
    ngram_counts, letter_counts = np.split(
        counts[nonempty_idx], [_NUM_NGRAM_BUCKETS], axis=1
    )
    discounted_probs = (
        (1 - _UNSEEN_SHARE) * ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    )
    return LanguageModel(
        [languages[lang_idx] for lang_idx in nonempty_idx],
        np.log(discounted_probs + _UNSEEN_SHARE / _NUM_NGRAM_BUCKETS).astype(
            np.float32
        ),
        letter_counts >= _MIN_SCRIPT_SHARE * letter_counts.sum(axis=1, keepdims=True),
    )


def filter_by_language(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows, unchanged, whose ``text`` has a detected language scoring at least ``min_score``."""
    predictions = documents.select(
        struct("*").alias("row"), model.identify().alias("found")
    )
    is_accepted = (col("found.lang") != UNDETERMINED) & (
        col("found.score") >= min_score
    )
    return predictions.filter(is_accepted).select("row.*")


def decode_language_spans(
    scores: np.ndarray, text_offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and the language of each span on each text's Viterbi path.

    ``scores`` is indexed by language and word. All texts are decoded in lockstep, longest first,
    so the words of each step are contiguous.
    """
    lengths = np.diff(text_offsets)
    steps = arrays.concat_ranges(0, lengths)
    step_offsets = arrays.lengths_to_offsets(np.bincount(steps))
    packed_idx = step_offsets[steps] + np.repeat(
        np.argsort(np.argsort(-lengths)), lengths
    )
    # Score of the best path ending at each language and word, relative to the best at that word.
    path_scores = np.empty_like(scores)
    path_scores[:, packed_idx] = scores
    previous = np.zeros((len(scores), len(lengths)), scores.dtype)
    for first, end in pairwise(step_offsets.tolist()):
        current = path_scores[:, first:end]
        current += np.maximum(previous[:, : end - first], -penalty)
        current -= np.maximum.reduce(current)
        previous = current
    path_scores = path_scores.take(packed_idx, axis=1)

    is_span_start = np.ones(path_scores.shape, bool)
    is_span_start[:, 1:] = (path_scores[:, :-1] < -penalty) | (steps[1:] == 0)
    span_start = np.maximum.accumulate(
        is_span_start * np.arange(len(steps), dtype=np.int32), axis=1
    )
    lang_by_start = np.full(len(steps), -1)
    last = text_offsets[1:][lengths > 0] - 1
    while len(last):
        lang_idx = path_scores[:, last].argmax(axis=0)
        first = span_start[lang_idx, last]
        lang_by_start[first] = lang_idx
        last = first[steps[first] > 0] - 1
    first = np.flatnonzero(lang_by_start >= 0)
    return first, lang_by_start[first]


@cache
def _build_script_table() -> np.ndarray:
    """Map each code point to a 1-based script id, ``_COMBINING_MARK``, or 0 for other non-letters."""
    scripts = np.full(sys.maxunicode + 1, _OTHER_SCRIPT, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in blocks:
            scripts[first : last + 1] = script_id
    scripts *= np.char.isalpha(np.arange(len(scripts), dtype=np.uint32).view("U1"))
    scripts[[p for p in range(0x20000) if unicodedata.category(chr(p))[0] == "M"]] = (
        _COMBINING_MARK
    )
    return scripts


class _ScriptWords:
    """The words in a batch of texts. Combining marks inherit the preceding letter's script."""

    def __init__(self, values: pa.Array):
        self.texts = texts = Characters(values)
        scripts = _build_script_table().take(texts.points)
        mark_starts, mark_ends = find_class_runs(
            scripts == _COMBINING_MARK, texts.bounds
        )
        inherited = np.where(
            np.isin(mark_starts, texts.bounds), 0, scripts[mark_starts - 1]
        )
        scripts[arrays.concat_ranges(mark_starts, mark_ends - mark_starts)] = np.repeat(
            inherited, mark_ends - mark_starts
        )

        self.starts, self.ends = find_class_runs(scripts, texts.bounds)
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.scripts, self.letters = scripts[self.starts], self.ends - self.starts
        words = arrays.extract_byte_ranges(
            texts.data, texts.byte_at[self.starts], texts.byte_at[self.ends]
        )
        encoded = words.dictionary_encode()
        self.spellings = encoded.dictionary
        self.spelling = encoded.indices.to_numpy()

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield vocabulary indices and n-gram hashes of the distinct words, per n-gram size."""
        lowercased = pc.utf8_lower(self.spellings.cast(pa.string()))
        padded = Characters(pc.binary_join_element_wise(" ", lowercased, " ", ""))
        vocab_idx = arrays.group_indices(np.diff(padded.bounds))
        char_hashes = arrays.mix64(padded.points)
        for size in _NGRAM_SIZES:
            hashes = arrays.hash_ngrams(char_hashes, size) >> 64 - _NGRAM_HASH_BITS
            within_word_idx = np.flatnonzero(
                vocab_idx[: len(hashes)] == vocab_idx[size - 1 :]
            )
            yield vocab_idx[within_word_idx], hashes[within_word_idx].view(np.int64)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
    """Yield n-gram counts and per-script letter counts for each language in each batch."""
    for batch in batches:
        for lang_idx in batch["language"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["language"], lang_idx))
            counts = np.zeros(_NUM_FEATURES)
            for chunk in tasks.iter_text_slices(texts, _SLICE_BYTES):
                words = _ScriptWords(texts[chunk])
                word_counts = np.bincount(words.spelling).astype(float)
                for vocab_idx, ngrams in words.grams():
                    counts[:_NUM_NGRAM_BUCKETS] += np.bincount(
                        ngrams, word_counts[vocab_idx], _NUM_NGRAM_BUCKETS
                    )
                counts[_NUM_NGRAM_BUCKETS:] += np.bincount(
                    words.scripts, words.letters, _NUM_FEATURES - _NUM_NGRAM_BUCKETS
                )
            nonzero_idx = np.flatnonzero(counts)
            yield {
                "feature": lang_idx * _NUM_FEATURES + nonzero_idx,
                "count": counts[nonzero_idx],
            }


def _score_words(model: LanguageModel, words: _ScriptWords) -> np.ndarray:
    """Return log likelihoods by language and word, relative to each word's best language."""
    scores = np.zeros((len(model.languages), len(words.spellings)))
    for vocab_idx, ngrams in words.grams():
        for lang_scores, ngram_scores in zip(scores, model.gram_scores):
            lang_scores += np.bincount(
                vocab_idx, ngram_scores.take(ngrams), len(lang_scores)
            )
    scripts = np.zeros(len(words.spellings), int)
    scripts[words.spelling] = words.scripts
    is_candidate = model.written_in[:, scripts]
    # Each letter appears in n-grams of every size, so their sum overcounts the evidence.
    scores = (scores - scores.max(axis=0, where=is_candidate, initial=-np.inf)) / len(
        _NGRAM_SIZES
    )
    scores = np.where(is_candidate, scores, _EXCLUDED_SCORE * is_candidate.any(axis=0))
    return scores.astype(np.float32).take(words.spelling, axis=1)


def _identify_languages(
    model: LanguageModel, penalty: float, values: pa.Array
) -> pa.Array:
    num_texts = len(values)
    labels = pa.array([*model.languages, UNDETERMINED])
    words = _ScriptWords(
        values if model.languages else pa.nulls(num_texts, pa.string())
    )
    predicted_lang = np.full(num_texts, len(model.languages))
    confidence = np.zeros(num_texts)
    scores = _score_words(model, words)
    first_word, span_lang = decode_language_spans(scores, words.bounds, penalty)
    text_idx = np.searchsorted(words.bounds, first_word, "right") - 1

    if len(first_word):
        known_letters = words.letters * model.written_in.any(axis=0)[words.scripts]
        letter_counts, log_likelihoods = np.zeros((2, num_texts, len(model.languages)))
        np.add.at(
            letter_counts,
            (text_idx, span_lang),
            np.add.reduceat(known_letters, first_word),
        )
        nonempty_idx = np.unique(text_idx)
        predicted_lang[nonempty_idx] = best_lang = letter_counts[nonempty_idx].argmax(
            axis=1
        )
        is_predicted = span_lang == predicted_lang[text_idx]
        np.add.at(
            log_likelihoods,
            text_idx[is_predicted],
            np.add.reduceat(scores, first_word, axis=1).T[is_predicted],
        )
        posterior = np.exp(
            log_likelihoods[nonempty_idx, best_lang]
            - np.logaddexp.reduce(log_likelihoods[nonempty_idx], axis=1)
        )
        letter_share = letter_counts[nonempty_idx, best_lang] / np.add.reduceat(
            words.letters, words.bounds[nonempty_idx]
        )
        confidence[nonempty_idx] = letter_share * posterior

    last_word = np.append(first_word, len(words.starts))[1:] - 1
    text_starts = words.texts.bounds[text_idx]
    spans = arrays.make_struct_array(
        lang=labels.take(span_lang),
        start=words.starts[first_word] - text_starts,
        end=words.ends[last_word] - text_starts,
    )
    spans_by_text = arrays.make_list_array(text_idx, num_texts, spans)
    return arrays.make_struct_array(
        lang=labels.take(predicted_lang), score=confidence, spans=spans_by_text
    )
