import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from feedworks.frames import create_local_df
from feedworks.llm import decontamination, queries, queries_sql
from feedworks.llm.decontamination import (
    BLOCK_BYTES,
    decontaminate,
    find_contamination,
    find_longest_matches,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    sha256,
)
from tests.support.compare import assert_matches_sql, get_final_plan


def words_of(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def reference_hits(texts, items, window=10):
    """Return, for each text, the (word position, item ID) pairs covered by a matching benchmark n-gram."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, words_of(text)) for item_id, text in items):
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    return [
        {
            (position, item_id)
            for size in ngram_sizes
            for start in range(len(words) - size + 1)
            for item_id in item_ids_by_ngram.get(words[start : start + size], ())
            for position in range(start, start + size)
        }
        for words in map(words_of, texts)
    ]


def assert_findings_match_reference(findings, texts, items, window=10):
    for finding, text, hits in zip(
        findings, texts, reference_hits(texts, items, window), strict=True
    ):
        positions, item_ids = {position for position, _ in hits}, {
            item_id for _, item_id in hits
        }
        starts = sorted(
            position for position in positions if position - 1 not in positions
        )
        ends = sorted(
            position + 1 for position in positions if position + 1 not in positions
        )
        assert [
            (passage["start"], passage["end"]) for passage in finding["passages"]
        ] == list(zip(starts, ends))
        assert (finding["n_words"], Counter(finding["item_ids"])) == (
            len(words_of(text)),
            Counter(item_ids),
        )


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


def make_small_vocab_text(rng, num_words):
    return "".join(
        rng.choice(["a ", "A,", "b\n", "É ", "é-"]) for _ in range(num_words)
    )


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 500])
def test_passages_cover_exactly_the_matching_ngrams(spark, block_bytes):
    rng = random.Random(1)
    items = [
        (item_id, make_small_vocab_text(rng, rng.randint(4, 14)))
        for item_id in range(20)
    ]
    items += [
        (3, "ab " * 40),
        (3, "ab " * 40),
        (None, "7"),
        (30, None),
        (31, "?!"),
        (32, prose("long", 30)),
    ]
    rows = [
        (doc_id, make_small_vocab_text(rng, rng.randrange(60))) for doc_id in range(100)
    ] + make_edge_case_rows()
    actual = find_contamination(
        documents(spark, rows), benchmark(spark, items), 6, block_bytes
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert_findings_match_reference(
        [row.asDict() for row in actual], [row.text for row in actual], items, 6
    )
    assert_extra_columns_preserved(actual)


def test_removes_only_documents_with_a_full_ngram_match(spark):
    item_words = prose("item", 30).split()
    rows = [
        (1, "before " + ", ".join(item_words[5:15]).replace("k", "K") + " after"),
        (2, " ".join(item_words[5:14])),
        (3, " ".join(item_words[14:20])),
        (4, " ".join([*item_words[:9], "other", *item_words[9:18]])),
        (5, "It has a short item."),
        (6, None),
    ]
    docs_df = documents(spark, rows)
    clean_df = decontaminate(
        docs_df, benchmark(spark, [(1, " ".join(item_words)), (2, "a SHORT item")])
    )
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [2, 3, 4, 6]


def test_finds_longest_matches_across_shards(spark):
    rng = random.Random(2)
    items = dict(
        enumerate(
            [*(make_small_vocab_text(rng, 25) for _ in range(10)), "nowhere", None]
        )
    )
    texts = dict(
        enumerate([*(make_small_vocab_text(rng, 80) for _ in range(40)), None])
    )
    matches = find_longest_matches(
        documents(spark, texts.items()).repartition(4), benchmark(spark, items.items())
    ).collect()
    corpus = " | ".join(" ".join(words_of(text)) for text in texts.values())
    assert sorted(row.item_id for row in matches) == list(range(10))
    for item_id, length, item_start, doc_id, doc_start in matches:
        item_words = words_of(items[item_id])
        assert (
            item_words[item_start:][:length]
            == words_of(texts[doc_id])[doc_start:][:length]
        )
        assert length == max(
            b - a
            for b in range(26)
            for a in range(b)
            if " ".join(item_words[a:b]) in corpus
        )


def test_multi_block_benchmark_uses_one_scan_and_no_shuffle(spark, sample_dir):
    docs_df, benchmark_df = (
        queries.read_table(spark, sample_dir, name)
        for name in ("documents", "benchmark")
    )
    clean_df = decontaminate(docs_df, benchmark_df, block_bytes=5000)
    assert get_final_plan(clean_df).count(
        "FileScan"
    ) == 1 and "Exchange" not in get_final_plan(clean_df)
    assert (
        clean_df.count()
        == decontaminate(docs_df, benchmark_df).count()
        < docs_df.count()
    )


def find_with_memory_limit(limit_mb, spark, items, texts):
    """Return a single task's findings, asserting that its peak memory usage stays below `limit_mb`."""
    blocks = decontamination._write_benchmark_blocks(
        benchmark(spark, items), BLOCK_BYTES
    )
    finder, texts = decontamination._ContaminationFinder(
        blocks, 10, pa.int64(), True
    ), pa.array(texts, pa.binary())
    tracemalloc.start()
    try:
        max_batch_bytes = max(batch.nbytes for batch in finder.findings(texts))
        assert tracemalloc.get_traced_memory()[1] + max_batch_bytes < limit_mb * 1024**2
    finally:
        tracemalloc.stop()
    return pa.concat_arrays(list(finder.findings(texts)))


PROMPT = "answer the following question with one of the four letters below"


def test_memory_is_bounded_when_all_items_and_documents_share_a_prompt(spark):
    items = [(item_id, f"{PROMPT} {prose(item_id, 12)}") for item_id in range(2000)]
    texts = [f"{i} {PROMPT}" for i in range(4000)]
    findings = find_with_memory_limit(40, spark, items, texts)
    assert_findings_match_reference(findings[:1].to_pylist(), texts[:1], items)
    assert findings.equals(findings.take([0] * len(texts)))


def test_long_text_is_searched_in_chunks_without_missing_ngrams(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_SHARD_BYTES", 20_000)
    rng = random.Random(3)
    items = [(item_id, make_small_vocab_text(rng, 30)) for item_id in range(200)]
    texts = ["a", make_small_vocab_text(rng, 200_000), "", "x" * 30_000]
    assert_findings_match_reference(
        find_with_memory_limit(4, spark, items, texts).to_pylist(), texts, items
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    assert (
        decontaminate(
            documents(spark, [(1, "a"), (2, "")]), benchmark(spark, [])
        ).count()
        == 2
    )


def test_report_matches_brute_force_ngram_lookup(spark, sample_dir):
    rows, expected = read_sample_rows(sample_dir), []
    items = read_sample_rows(sample_dir, "benchmark", ["item_id", "text"])
    for (doc_id, text), hits in zip(
        rows, reference_hits([text for _, text in rows], items)
    ):
        positions = {position for position, _ in hits}
        item_ids = sorted({str(item_id) for _, item_id in hits})
        expected.append(
            (
                doc_id,
                len(words_of(text)),
                len(positions),
                len(item_ids),
                sha256(",".join(item_ids)),
                bool(hits),
            )
        )
    assert any(row[-1] for row in expected)
    assert sorted(
        map(tuple, queries.benchmark_overlap(spark, sample_dir).collect())
    ) == sorted(expected)


def test_report_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.benchmark_overlap(spark, sample_dir),
        sample_dir,
        queries_sql.BENCHMARK_OVERLAP,
    )
