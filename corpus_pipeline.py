"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns. Every stage returns empty output for empty
input. Texts are never truncated, and extra columns pass through unchanged.

Usage: ``spark-submit corpus_pipeline.py <input tables folder> <new output folder>``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from rollbook.llm.decontamination import drop_contaminated
from rollbook.llm.encoding import read_tokenizer
from rollbook.llm.jaccard_join import drop_near_duplicates
from rollbook.llm.language import fit_language_model, filter_by_language
from rollbook.llm.packing import pack_documents
from rollbook.llm.queries import END_OF_DOCUMENT, PIECE_COLUMNS, TRAINING_TOKENIZER
from rollbook.llm.secret_scan import fit_scanner, redact_secrets
from rollbook.llm.tasks import shuffle_cleanup
from rollbook.session import build_session
from rollbook.sources.extract import Extract
from rollbook.sources.scratch import cleanup_intermediates, create_temporary_folder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one of the corpus's labelled languages.

    Unlabelled documents are classified like any other. Documents with null text or no letters are
    dropped. If there are no labelled documents to train on, the result is empty.
    """
    return filter_by_language(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and keep the first document in each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with the ``benchmark`` table."""
    return drop_contaminated(docs, Extract(spark, sf_dir).table("benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder, preserving all rows and null texts."""
    return redact_secrets(docs, fit_scanner(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence piece, with its token IDs. Null text counts as empty."""
    pieces_df = pack_documents(
        docs, read_tokenizer(TRAINING_TOKENIZER), END_OF_DOCUMENT
    )
    return pieces_df.withColumn("ids_crc32", crc32("token_ids")).select(
        *PIECE_COLUMNS, "token_ids"
    )


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to the shared folder."""
    docs = Extract(spark, sf_dir).table("documents")
    for name, stage in STAGES:
        path = f"{create_temporary_folder(spark)}/{name}"
        with cleanup_intermediates(), shuffle_cleanup(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the pieces of the sequences")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
