"""Predefined queries that run the corpus operators on whole tables, given (spark, data_dir).

Each applies one operator with its production settings and returns counts and digests instead of
the texts, spans or files that the operator itself produces. A ``<NAME>_SQL`` constant next to a
function is its brute-force reference implementation in DuckDB SQL.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from rollbook.llm.decontamination import find_contamination
from rollbook.llm.embedding_dedup import find_near_duplicate_vectors
from rollbook.llm.encoding import read_tokenizer
from rollbook.llm.jaccard_join import cluster_near_duplicates
from rollbook.llm.language import fit_language_model
from rollbook.llm.packing import pack_documents
from rollbook.llm.secret_scan import LEARNED_KIND, PATTERNS, fit_scanner
from rollbook.llm.substring_dedup import remove_repeated_words
from rollbook.llm.suffix_dedup import remove_duplicate_substrings
from rollbook.llm.token_counts import count_section_tokens
from rollbook.llm.web_archives import (
    extract_pages,
    locate_records,
    read_records,
    write_archives,
)
from rollbook.sources.extract import Extract
from rollbook.sources.scratch import create_temporary_folder

TRAINING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1

PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)

# Expressions that the reference queries below use to split a text into symbols.
_WORDS_SQL = r"regexp_extract_all(text, '[^ \t-\r]+')"
_LOWER_WORDS_SQL = r"regexp_extract_all(lower(text), '[^ \t-\r]+')"
_NORMALIZED_WORDS_SQL = (
    f"regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), "
    r"'[0-9a-z\x{80}-\x{10FFFF}]+')"
)
_HEX_BYTES_SQL = "regexp_extract_all(hex(encode(text)), '..')"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Extract(spark, data_dir).table("documents")


def _build_positions_sql(
    table: str, id_column: str, symbols_sql: str, window_size: int
) -> str:
    """Build two CTEs: ``<table>_rows`` with each row's ``symbols``, and ``<table>_places`` with
    each ``symbol`` and the window of up to ``window_size`` symbols starting at it (``ahead``).
    """
    return f"""
{table}_rows AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, {id_column}, coalesce({symbols_sql}, []) AS symbols
    FROM {table}),
{table}_places AS (
    SELECT *, list(symbol) OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND {window_size - 1} FOLLOWING
    ) AS ahead
    FROM (SELECT row_no, {id_column}, unnest(symbols) AS symbol,
                 generate_subscripts(symbols, 1) AS place
          FROM {table}_rows))"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum."""
    tokenizer = read_tokenizer(TRAINING_TOKENIZER)
    pieces = pack_documents(
        _read_documents(spark, data_dir), tokenizer, END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", crc32("token_ids")).select(
        *PIECE_COLUMNS, "cost"
    )


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word sequences that repeat in the corpus and summarize the result per document."""
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return remove_repeated_words(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_WORD_REMOVAL_SQL = f"""
WITH {_build_positions_sql("documents", "doc_id", _WORDS_SQL, 35)},
repeats AS (
    SELECT row_no, place FROM documents_places WHERE len(ahead) = 35
    QUALIFY count(*) OVER (PARTITION BY array_to_string(ahead, ' ')) > 1),
removed AS (SELECT DISTINCT row_no, unnest(range(place, place + 35)) AS place FROM repeats),
kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(symbol, ' ' ORDER BY place) AS content
    FROM documents_places ANTI JOIN removed USING (row_no, place) GROUP BY row_no)
SELECT doc_id, len(symbols) AS n_words, len(symbols) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(content, '')) AS kept_sha256
FROM documents_rows LEFT JOIN kept USING (row_no)
"""


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return cluster_near_duplicates(_read_documents(spark, data_dir))


SIMILAR_DOCUMENTS_SQL = f"""
WITH RECURSIVE {_build_positions_sql("documents", "doc_id", _LOWER_WORDS_SQL, 5)},
grams AS (
    SELECT *, count(*) OVER (PARTITION BY row_no) AS size
    FROM (SELECT DISTINCT row_no, ahead FROM documents_places WHERE len(ahead) = 5 OR place = 1)),
links AS MATERIALIZED (
    SELECT a.row_no, b.row_no AS other FROM grams a JOIN grams b USING (ahead)
    WHERE a.row_no <> b.row_no GROUP BY a.row_no, b.row_no, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))),
reachable AS (
    SELECT row_no, doc_id AS reached FROM documents_rows
    UNION SELECT other, reached FROM reachable JOIN links USING (row_no))
SELECT doc_id, (SELECT min(reached) FROM reachable WHERE row_no = d.row_no) AS class_id,
       (SELECT count(*) FROM links WHERE row_no = d.row_no) AS n_links
FROM documents_rows d
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match benchmark items, and which items they match."""
    benchmark = Extract(spark, data_dir).table("benchmark")
    item_ids_csv = array_join(array_sort(col("item_ids").cast("array<string>")), ",")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_CONTAMINATION_SQL = f"""
WITH {_build_positions_sql("documents", "doc_id", _NORMALIZED_WORDS_SQL, 10)},
{_build_positions_sql("benchmark", "item_id", _NORMALIZED_WORDS_SQL, 10)},
item_windows AS (
    SELECT item_id::VARCHAR AS item, ahead AS content FROM benchmark_places
    WHERE len(ahead) = 10 OR place = 1),
document_windows AS (
    SELECT row_no, place, width, ahead[1:width] AS content FROM documents_places
    JOIN (SELECT DISTINCT len(content) AS width FROM item_windows) ON width <= len(ahead)),
hits AS (
    SELECT row_no, item, unnest(range(place, place + width)) AS place
    FROM document_windows JOIN item_windows USING (content))
SELECT doc_id, len(symbols) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(found, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hit IS NOT NULL AS contaminated
FROM documents_rows LEFT JOIN (
    SELECT row_no, count(DISTINCT place) AS hit, count(DISTINCT item) AS found,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY row_no) USING (row_no)
"""


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's same-label near duplicates and whether it is their representative."""
    return find_near_duplicate_vectors(Extract(spark, data_dir).table("embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with 20% of documents held out.

    Documents with a null id are also held out.
    """
    documents = _read_documents(spark, data_dir)
    fold = crc32(col("doc_id").cast("string")) % 5
    is_held_out = coalesce(fold == 0, lit(True))
    prediction = fit_language_model(documents.filter(~is_held_out)).identify()
    return documents.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    ).select(
        "doc_id",
        "held_out",
        col("found.lang").alias("lang_pred"),
        "found.score",
        _format_spans(col("found.spans"), "lang").alias("spans"),
    )


def earlier_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove byte substrings seen in an earlier document and summarize the result per document."""
    return remove_duplicate_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


EARLIER_BYTE_REMOVAL_SQL = f"""
WITH {_build_positions_sql("documents", "doc_id", _HEX_BYTES_SQL, 50)},
repeats AS (
    SELECT row_no, place FROM documents_places WHERE len(ahead) = 50
    QUALIFY doc_id IS DISTINCT FROM min(doc_id) OVER (PARTITION BY array_to_string(ahead, ''))),
removed AS (SELECT DISTINCT row_no, unnest(range(place, place + 50)) AS place FROM repeats),
spans AS (
    SELECT row_no, count(*) AS covered, count(DISTINCT run) AS runs
    FROM (SELECT row_no, place - row_number() OVER (PARTITION BY row_no ORDER BY place) AS run
          FROM removed)
    GROUP BY row_no),
kept AS (
    SELECT row_no, string_agg(symbol, '' ORDER BY place) AS content
    FROM documents_places ANTI JOIN removed USING (row_no, place) GROUP BY row_no)
SELECT doc_id, len(symbols) AS n_bytes, coalesce(covered, 0) AS n_removed,
       coalesce(runs, 0) AS n_spans, sha256(unhex(coalesce(content, ''))) AS kept_sha256
FROM documents_rows LEFT JOIN spans USING (row_no) LEFT JOIN kept USING (row_no)
"""


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential counts by pattern and the spans of all its credentials."""

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    documents = _read_documents(spark, data_dir)
    pattern_spans = F.filter("spans", lambda span: span.kind != LEARNED_KIND)
    spans = fit_scanner(documents).spans(whole_matches=True)
    return documents.select("doc_id", spans.alias("spans")).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PATTERNS),
        sha2(_format_spans(pattern_spans, "kind"), 256).alias("base_sha256"),
        _format_spans(col("spans"), "kind").alias("spans"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to web archives, read them back, and return each page's record metadata."""
    archives = write_archives(
        Extract(spark, data_dir).table("pages"), create_temporary_folder(spark)
    )
    return extract_pages(read_records(locate_records(archives))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVE_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest
    FROM pages),
referring AS (
    SELECT *, CASE WHEN payload_bytes >= 1000
        THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM referring
"""


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's first sentence and in each of its paragraphs."""
    return count_section_tokens(
        _read_documents(spark, data_dir), read_tokenizer(COUNTING_TOKENIZER)
    )


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as a comma-separated string of ``label:start:end`` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span[label_field], span.start, span.end)
    )
    return array_join(formatted, ",")
