"""Predefined reports that take ``(spark, data_dir)``, run one operator over a full table and summarise its output.

``data_dir`` contains ``documents``, ``labels``, ``benchmark`` and ``embeddings`` as ``<name>.parquet``.
:func:`build_hard_negatives` and :func:`summarize_trie_nodes` take their input DataFrame directly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby, starmap
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.frames import repartition_small_scan
from feedworks.llm import (
    bpe,
    decontamination,
    language,
    packing,
    pii,
    repeats,
    search,
    secret_scan,
    sharding,
    simhash,
    toxicity,
)
from feedworks.llm.frames import Batches, map_batches, text_bytes
from feedworks.llm.negatives import mine_hard_negatives, quantize
from feedworks.llm.prefix_trie import build_trie
from feedworks.llm.secret_examples import generate_labelled_findings
from feedworks.llm.word_bpe import WordBpe

NUM_NEIGHBOURS = 5
QUERY_STRIDE = 50
NUM_SHARDS = 8
ANCHOR_STRIDE = 100
END_OF_DOCUMENT_ID = 1

_IDS_PER_CHUNK = 1 << 16
_DIGESTS_PER_BATCH = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``doc_id``, ``text`` and any extra ``columns``. A single small file is repartitioned across all cores."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", *columns)
    return (
        repartition_small_scan(docs, "doc_id") if len(docs.inputFiles()) == 1 else docs
    )


def held_out() -> Column:
    """Return a boolean column that flags the 25% of documents held out from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained without the held-out split."""
    docs = read_documents(spark, data_dir, "lang")
    predictions = language.identify_language(
        docs, language.fit(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out(), "lang_pred", "score", "distance", "rejected"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the unobfuscated matches, and the spans of all matches."""
    pii_df = pii.find_pii(read_documents(spark, data_dir))
    plain_spans = F.filter("personal_data", lambda span: ~span.disguised)

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(plain_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return pii_df.select(
        "doc_id",
        *map(count_matches, pii.PII_KINDS),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans("personal_data").alias("spans"),
        (F.size("personal_data") - F.size(plain_spans))
        .cast("bigint")
        .alias("n_disguised"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding, by inner product after quantization."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return search.top_k(
        search.quantize(queries), search.quantize(embeddings), NUM_NEIGHBOURS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document with a lexicon tuned on the labels of the training split."""
    docs = read_documents(spark, data_dir)
    lexicon = toxicity.train_lexicon(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, lexicon).select(
        "doc_id", held_out(), "score", predicted, "toxic_terms"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its connected component of near-duplicates."""
    clusters = simhash.find_near_duplicates(read_documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which benchmark items they match."""
    contamination = decontamination.find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    matched_words_sql = "aggregate(passages, 0L, (words, passage) -> words + passage.end - passage.start)"
    item_ids = F.sort_array(F.array_compact(F.col("item_ids").cast("array<string>")))
    return contamination.select(
        "doc_id",
        "n_words",
        F.expr(matched_words_sql).alias("n_hit"),
        F.size(item_ids).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.size("passages") > 0).alias("contaminated"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per detected secret, with its offsets, score, truncated preview and digest."""
    docs = read_documents(spark, data_dir, "source")
    return secret_scan.scan_secrets(
        docs, secret_scan.fit(generate_labelled_findings(docs))
    ).select(
        "doc_id",
        "start",
        "end",
        "score",
        F.concat(F.left("value", F.lit(3)), F.lit("…")).alias("preview"),
        F.sha2("value", 256).alias("value_sha256"),
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by row count and source mix, and report their sizes and checksums."""
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.length(text_bytes()).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
    )
    return sharding.assign_shards(manifest, NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' as law",
        "shard",
        "slot",
        "cast(null as int) as grown_shard",
        "source",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and of the decoded text."""
    return bpe.encode_and_decode(
        read_documents(spark, data_dir), bpe.Vocabulary.load()
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes that duplicate an earlier substring of at least 100 bytes, and hash the rest."""
    removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
    return repeats.remove_duplicate_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        (F.length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4096-token sequences and return each chunk's position and token checksum."""
    chunks = packing.tokenize_and_chunk(
        read_documents(spark, data_dir), WordBpe.load().encoder, END_OF_DOCUMENT_ID
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    )


def build_hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Mine training triplets from all ``vec_id, label, embedding`` rows, using every 100th row as an anchor."""
    vectors = quantize(embeddings)
    return mine_hard_negatives(
        vectors.filter(F.col("vec_id") % ANCHOR_STRIDE == 0), vectors
    )


def summarize_trie_nodes(conversations: DataFrame) -> DataFrame:
    """Build a trie of turn sequences and return each node's statistics and a digest of the ids that end there."""
    trie = build_trie(conversations)
    stat_columns = (
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    )
    digest = F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return trie.nodes.join(_compute_id_digests(trie.ends), "node", "left").select(
        *stat_columns, digest
    )


def _compute_id_digests(end_nodes: DataFrame) -> DataFrame:
    """Compute the SHA-256 of each ``node``'s ``conv_id`` values, sorted ascending and joined with commas.

    SHA-256 cannot be combined from partial results. The ids are therefore sorted and serialized in parallel, in chunks
    of bounded size, and each node's chunks are then streamed through the hash.
    """
    joined_ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    ).alias("ids")
    chunks = end_nodes.groupBy(
        "node", F.expr(f"conv_id div {_IDS_PER_CHUNK}").alias("chunk")
    ).agg(joined_ids)

    def hash_node_ids(node: bytes, rows: Iterator[dict]) -> dict:
        hasher = hashlib.sha256(next(rows)["ids"].encode())
        for row in rows:
            hasher.update(f",{row['ids']}".encode())
        return {"node": node, "digest": hasher.hexdigest()}

    def hash_partition(batches: Batches) -> Batches:
        by_node = groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("node")
        )
        return map(
            pa.RecordBatch.from_pylist,
            batched(starmap(hash_node_ids, by_node), _DIGESTS_PER_BATCH),
        )

    sorted_chunks = chunks.repartition("node").sortWithinPartitions("node", "chunk")
    return map_batches(sorted_chunks, hash_partition, "node binary, digest string")
