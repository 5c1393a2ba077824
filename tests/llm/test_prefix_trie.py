"""Test the prefix trie against a reference built from every prefix of every conversation. All turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedworks.frames import create_local_df
from feedworks.llm.prefix_trie import build_trie, build_turn_sequences, with_last_turn
from feedworks.llm.queries import summarize_trie_nodes
from feedworks.session import using_settings
from tests.llm.support import CONFLICTING_COLUMN_NAMES, read_sample_rows, sha256
from tests.support.compare import assert_rows

COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)


def reference_nodes(rows, turnless=()):
    conversations = defaultdict(tuple, dict.fromkeys(turnless, ()))
    for _, _, role, text, conv_id in sorted(
        (t is not None, t or 0, r or "", x or "", c) for c, t, r, x in rows
    ):
        conversations[conv_id] += ((role, text),)
    conv_ids_by_node = defaultdict(list)
    stats_by_node = defaultdict(lambda: [0, 0, 0])
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_node[turns[:depth]].append(conv_id)
    for node, ids in conv_ids_by_node.items():
        is_leaf = all(conversations[conv_id] == node for conv_id in ids)
        for depth in range(len(node) + 1):
            ancestor_stats = stats_by_node[node[:depth]]
            ancestor_stats[0] += depth == len(node) - 1
            ancestor_stats[1] += is_leaf
            ancestor_stats[2] += (len(ids) - 1) * len(node[-1][1]) if node else 0
    for node, ids in conv_ids_by_node.items():
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if conversations[conv_id] == node
        )
        yield ids[0], len(node), conv_ids_by_node[node[:-1]][0] if node else None, len(
            ids
        ), *stats_by_node[node], sha256(terminal_ids)


def make_turns_df(spark, rows):
    extra_columns = dict.fromkeys(
        [
            *CONFLICTING_COLUMN_NAMES.split(),
            "turns",
            "keys",
            "depth",
            "node",
            "content",
        ],
        F.lit("extra"),
    )
    return create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).withColumns(extra_columns)


def sequences(spark, rows):
    return build_turn_sequences(make_turns_df(spark, rows))


def make_branching_rows(num_conversations):
    """Generate conversations from a few distinct turns. About a third are identical, and one extra is very deep."""
    rng = random.Random(4)
    rows = [(-5, turn, "user", "hi") for turn in range(300)]
    for conv_id in rng.sample(range(-99_999, 999_999, 7), num_conversations):
        texts = (
            ["hi", "é😀", "hi"]
            if conv_id % 3 == 0
            else rng.choices(["hi", "é😀", ""], k=rng.randint(1, 7))
        )
        rows += [(conv_id, turn, "user", text) for turn, text in enumerate(texts)]
    return rows


def test_sample_data_matches_reference_trie(spark, sample_dir):
    rows = read_sample_rows(
        sample_dir, "conversations", ("conv_id", "turn", "role", "text")
    ) + make_branching_rows(200)
    assert_rows(
        summarize_trie_nodes(sequences(spark, rows)), list(reference_nodes(rows))
    )


@pytest.mark.parametrize(("fan_in", "batch_rows"), [(2, "1"), (3, "25")])
def test_merges_nodes_across_batches_tasks_and_rounds(spark, fan_in, batch_rows):
    rows = make_branching_rows(500)
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with using_settings(spark, settings):
        trie = build_trie(sequences(spark, rows), fan_in)
    assert_rows(
        trie.nodes.select(*COLUMNS), [node[:-1] for node in reference_nodes(rows)]
    )
    depths = {row.node: row.depth for row in trie.nodes.collect()}
    assert all(
        depths.get(row.parent, -1) == row.depth - 1 for row in trie.nodes.collect()
    )


def test_handles_nulls_ties_duplicates_long_texts_and_empty_conversations(spark):
    long_text = "word " * 200_000
    rows = [
        (1, None, None, None),
        (1, -1, "a", "b"),
        (2, 7, "", ""),
        (2, 9, "ab", ""),
        (3, 0, "", "ab"),
    ]
    rows += [
        (4, 0, "user", f"{long_text}b"),
        (4, 0, "user", f"{long_text}a"),
        (5, 1, "user", f"{long_text}a"),
        (5, 2, "user", long_text),
    ]
    rows += [
        (6, None, "z", "x"),
        (6, None, "z", "x"),
        (6, None, "y", "y"),
        (6, 0, "a", "a"),
        (7, 3, "y", "y"),
    ]
    empty_conversations_df = spark.range(8, 10).selectExpr(
        "id as conv_id", "if(id = 8, array(), null) as turns"
    )
    conversations_df = sequences(
        spark, [*rows, (None, 0, "user", "of no conversation")]
    ).union(empty_conversations_df)
    assert_rows(
        summarize_trie_nodes(conversations_df),
        list(reference_nodes(rows, turnless=[8, 9])),
    )


def test_last_turns_along_a_path_reconstruct_the_conversation(spark):
    rows = [
        (1, None, None, None),
        (1, 0, "user", "b" * 99_999),
        (1, 0, "user", "a"),
        (2, 5, "", ""),
        (2, 5, "", ""),
    ]
    rows += make_branching_rows(40)
    turns_df = make_turns_df(spark, [*rows, (None, 0, "user", "of no conversation")])
    trie = build_trie(build_turn_sequences(turns_df))
    enriched_nodes = with_last_turn(
        trie.nodes.withColumn("text", F.lit("in the way")), turns_df
    ).collect()
    nodes_by_id = {node.node: node for node in enriched_nodes}

    def reconstruct_turns(node):
        return (
            [*reconstruct_turns(nodes_by_id[node.parent]), (node.role, node.text)]
            if node.depth
            else []
        )

    expected = defaultdict(list)
    for _, _, role, text, conv_id in sorted(
        (t is not None, t or 0, r or "", x or "", c) for c, t, r, x in rows
    ):
        expected[conv_id].append((role, text))
    assert {
        end.conv_id: reconstruct_turns(nodes_by_id[end.node])
        for end in trie.ends.collect()
    } == expected
    assert len(enriched_nodes) == trie.nodes.count()
    assert [(node.role, node.text) for node in enriched_nodes if not node.depth] == [
        (None, None)
    ]
    assert with_last_turn(
        trie.nodes.filter("false"), make_turns_df(spark, [])
    ).isEmpty()


def test_empty_input_produces_no_nodes(spark):
    assert summarize_trie_nodes(sequences(spark, [])).isEmpty()
