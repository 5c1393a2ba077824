"""From raw documents to token ids: language filter, near-duplicate removal, decontamination, redaction and BPE.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the input columns, including any extra ones, and empty input gives empty output. ``data_dir`` contains
``documents.parquet`` and ``benchmark.parquet``.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <new output folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm import bpe, decontamination, language, pii, simhash
from feedworks.llm.frames import materialize_to_storage
from feedworks.llm.queries import held_out, read_table
from feedworks.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that are null, contain no letters, or match none of the languages learned from ``lang``.

    Classification uses only the text, so the label or id may be null, and duplicate rows get the same result.
    """
    return language.filter_known_languages(docs, language.fit(docs.filter(~held_out())))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) from each cluster of exact and near duplicates.

    Identical rows count as duplicates, and all texts without words, including nulls, form a single cluster.
    """
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows containing a word 10-gram from a benchmark item, or an entire shorter item. Null texts are kept."""
    return decontamination.decontaminate(docs, read_table(spark, data_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return ``doc_id, token_ids, n_tokens`` and a hash of the decoded text per row. Null texts yield no tokens."""
    return bpe.encode_and_decode(docs, bpe.Vocabulary.load()).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_redaction", redact_personal_data),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result to shared storage for the next stage to read."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_storage(stage(spark, docs, data_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
