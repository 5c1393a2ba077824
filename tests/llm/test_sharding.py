import zlib
from collections import Counter

import pyarrow.parquet as pq
import xxhash
from pyspark.sql import functions as F

from feedworks.frames import create_local_df
from feedworks.llm import queries
from feedworks.llm.sharding import assign_shards, shard_documents, write_shards
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    read_sample_rows,
)


def assert_shards_balanced_and_contiguous(rows, num_shards):
    sizes = [sum(row.shard == shard for row in rows) for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    expected_slots = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def seeded_hash(value):
    """Reproduce Spark's ``xxhash64(0, value)`` for an integer or string, where 0 is the shuffle seed."""
    data = value.encode() if isinstance(value, str) else value.to_bytes(8, "little")
    return int.from_bytes(
        xxhash.xxh64(data, xxhash.xxh64(bytes(4), 42).intdigest()).digest(), signed=True
    )


def test_shards_match_reference_shuffle_sort_and_split(spark):
    sources = ["hot"] * 200 + ["web"] * 93 + ["rare"] * 4 + ["single"]
    sort_keys = {}
    for name in set(sources):
        shuffled = sorted(
            (doc_id for doc_id, source in enumerate(sources) if source == name),
            key=seeded_hash,
        )
        phase = seeded_hash(name) % 2**20 / 2**20
        sort_keys |= {
            doc_id: ((rank - phase) / len(shuffled), name)
            for rank, doc_id in enumerate(shuffled, 1)
        }
    ordered_ids = sorted(sort_keys, key=sort_keys.get)
    rows = assign_shards(
        create_local_df(spark, enumerate(sources), "doc_id bigint, source string"), 8
    ).collect()
    actual = [
        (row.shard, row.doc_id)
        for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert actual == [
        (index * 8 // len(ordered_ids), doc_id)
        for index, doc_id in enumerate(ordered_ids)
    ]


def test_shards_and_their_prefixes_preserve_source_proportions(spark):
    sources = ["hot"] * 1503 + ["web"] * 700 + [None] * 160 + ["rare"] * 8
    rows = assign_shards(
        create_local_df(spark, enumerate(sources), "doc_id bigint, source string"), 8
    ).collect()
    assert_shards_balanced_and_contiguous(rows, 8)
    for shard in range(8):
        shard_sources = [
            row.source
            for row in sorted(rows, key=lambda row: row.slot)
            if row.shard == shard
        ]
        for prefix in (shard_sources, shard_sources[:60]):
            for source, total in Counter(sources).items():
                assert (
                    abs(prefix.count(source) - len(prefix) * total / len(sources)) < 3
                )
    # Rows within a source are shuffled rather than assigned in ID order.
    assert len({row.shard for row in rows if row.doc_id < 60}) == 8


def test_single_row_sources_are_spread_across_shards(spark):
    df = spark.range(800).selectExpr(
        "id as doc_id", "if(id < 400, 'big', string(id)) as source"
    )
    singleton_counts = Counter(
        row.shard for row in assign_shards(df, 4).collect() if row.source != "big"
    )
    assert all(80 <= singleton_counts[shard] <= 120 for shard in range(4))


def test_assignment_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(200).selectExpr("id as doc_id", "string(id % 3) as source")
    baseline, repartitioned, reseeded = (
        sorted(assign_shards(df.repartition(num_partitions), 5, seed).collect())
        for num_partitions, seed in [(1, 7), (6, 7), (1, 8)]
    )
    assert baseline == repartitioned != reseeded


def test_edge_case_documents_get_unique_slots_and_are_written_in_order(spark, tmp_path):
    docs = documents(spark, make_edge_case_rows()).withColumns(
        {"source": F.expr("string(doc_id % 2)"), "slot": F.lit("old")}
    )
    rows = shard_documents(docs, 3).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        make_edge_case_rows()
    )
    assert_shards_balanced_and_contiguous(rows, 3)
    assert_extra_columns_preserved(rows)

    write_shards(docs, str(tmp_path / "shards"), 3)
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    written_texts = [
        text
        for file in files
        for text in pq.read_table(file, columns=["text"])["text"].to_pylist()
    ]
    assert written_texts == [
        row.text for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]


def test_fewer_rows_than_shards(spark):
    for count in (0, 3):
        rows = assign_shards(
            spark.range(count).selectExpr("id as doc_id", "'a' as source"), 8
        ).collect()
        assert len(rows) == count
        assert_shards_balanced_and_contiguous(rows, 8)


def test_training_shards_query_assigns_every_document(spark, sample_dir):
    rows = queries.training_shards(spark, sample_dir).collect()
    texts = [(doc_id, text.encode()) for doc_id, text in read_sample_rows(sample_dir)]
    assert {row[:4] for row in rows} == {
        (doc_id, len(text) + 1, zlib.crc32(text), "rows") for doc_id, text in texts
    }
    assert_shards_balanced_and_contiguous(rows, 8)
    counts = Counter((row.source, row.shard) for row in rows)
    totals = Counter(row.source for row in rows)
    assert all(
        abs(counts[source, shard] - total / 8) < 2
        for source, total in totals.items()
        for shard in range(8)
    )
