"""Tests for table specs, storage layouts, and table maintenance jobs."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from feedworks.frames import create_local_df
from feedworks.loads.maintenance import (
    compact_deltas,
    build_current_table_spec,
    merge_corrections,
    upsert_greatest,
    write_compacted,
)
from feedworks.loads.targets import append_rows
from feedworks.operators.conformance import VERDICT_COLUMNS, conform
from feedworks.operators.registrations import get_current_registrations
from feedworks.plans.history_sql import CURRENT_REGISTRATIONS
from feedworks.schemas import TableSpec
from feedworks.sinks.keyed import aggregate_by_key, write_bucketed_tables
from feedworks.sinks.warehouse import Warehouse
from feedworks.sources.tables import read_table
from tests.support.compare import assert_matches_sql, assert_rows, get_final_plan
from tests.support.contacts import column

NOTES = TableSpec.declare("notes", {"note": "VARCHAR2(3) NOT NULL", "shelf": "string"})

CHARGES = TableSpec.declare(
    "charges",
    {
        "carrier": "string",
        "issue_month": "string",
        "phone_number": "string",
        "bill_total": "double",
    },
    month_column="issue_month",
)


@pytest.mark.parametrize(
    "declaration", ["blob", "date(3)", "varchar(3", "int; drop table notes"]
)
def test_rejects_unknown_column_types(declaration):
    with pytest.raises(ValueError, match="unknown type"):
        TableSpec.declare("notes", {"note": declaration})


def test_length_limit_counts_characters_unless_declared_in_bytes(spark):
    spec = TableSpec.declare(
        "names", {"first": "varchar(3)", "last": "varchar(3 byte)"}
    )
    df = create_local_df(spark, [("Đức", "Duc"), ("Đức", "Đức")], spec.ddl)
    assert_rows(
        conform(df, spec).select(*VERDICT_COLUMNS),
        [(None, None, None, None), ("too_long", "last", 6, 3)],
    )


@pytest.mark.parametrize(
    "layout", [{}, {"partition_by": "shelf"}, {"bucket_by": "note", "buckets": 2}]
)
def test_failed_replace_is_not_visible_in_existing_or_new_catalog(
    spark, warehouse, layout
):
    spec = replace(NOTES, **layout)
    warehouse.append(
        spec, create_local_df(spark, [("a", "top"), ("b", "low")], spec.ddl)
    )
    warehouse.replace(spec, warehouse.read("notes").withColumn("note", F.upper("note")))
    failing_df = warehouse.read("notes").withColumn(
        "note", F.expr("if(note = 'B', raise_error('lost'), 'x')")
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.replace(spec, failing_df)
    warehouse.append(spec, create_local_df(spark, [("c", "top")], spec.ddl))

    new_catalog = Warehouse(spark, f"{warehouse.database}_again", warehouse.location)
    new_catalog.create(spec)
    for catalog in (warehouse, new_catalog):
        assert_rows(catalog.read("notes"), [("A", "top"), ("B", "low"), ("c", "top")])
        assert catalog.fields("notes") == list(spec.fields)


def test_registration_upserts_are_order_independent(spark, warehouse, odd_dir):
    history_df = read_table(spark, odd_dir, "subscriber_history")
    spec = build_current_table_spec(buckets=2)
    for batch_filter in (
        "import_month >= '2021'",
        "carrier = 'Beta'",
        "import_month < '2021'",
        "carrier = 'Beta'",
    ):
        upsert_greatest(
            warehouse, spec, get_current_registrations(history_df.filter(batch_filter))
        )
    assert_matches_sql(warehouse.read(spec.name), odd_dir, CURRENT_REGISTRATIONS)


def test_small_upsert_writes_only_a_delta_and_failed_upsert_writes_nothing(
    spark, warehouse
):
    spec = replace(NOTES, bucket_by="note", buckets=4)
    upsert_greatest(
        warehouse,
        spec,
        spark.range(500).selectExpr("string(id) as note", "'low' as shelf"),
    )
    files_before = set(warehouse.read("notes").inputFiles())
    update_df = create_local_df(spark, [("7", "top")], spec.ddl)
    upsert_greatest(warehouse, spec, update_df)
    with pytest.raises(Exception, match="lost"):
        upsert_greatest(
            warehouse,
            spec,
            update_df.withColumn("shelf", F.raise_error("lost").cast("string")),
        )
    (delta_file,) = set(warehouse.read("notes").inputFiles()) ^ files_before
    assert_rows(spark.read.parquet(delta_file), [("7", "top")])
    assert "Exchange" not in get_final_plan(warehouse.read("notes"))

    expected = [(str(number), "top" if number == 7 else "low") for number in range(500)]
    assert_rows(warehouse.read("notes"), expected)
    compact_deltas(warehouse, spec)
    assert_rows(warehouse.read("notes_base"), expected)
    assert warehouse.read("notes_deltas").isEmpty()


def test_merge_corrections_is_idempotent_and_rewrites_only_affected_partitions(
    spark, warehouse
):
    existing_rows = [
        ("B", "202101", "x", 1.0),
        ("B", "202104", "x", 2.0),
        ("B", "202104", "y", 3.0),
    ]
    append_rows(warehouse, CHARGES, create_local_df(spark, existing_rows, CHARGES.ddl))
    file_rows = [(1, "early", datetime(2022, 1, 1)), (2, "late", datetime(2022, 2, 1))]
    files_df = create_local_df(
        spark, file_rows, "file_id long, path string, landed_at timestamp_ntz"
    )

    def merge_and_get_totals(*rows):
        corrections_df = create_local_df(
            spark, rows, f"{CHARGES.ddl}, file_id long, row_no long"
        )
        merge_corrections(warehouse, corrections_df, files_df, CHARGES)
        return column(warehouse, "charges", "bill_total")

    def get_q1_files():
        return [
            path for path in warehouse.read("charges").inputFiles() if "2021Q1" in path
        ]

    q1_files_before = get_q1_files()
    latest_rows = [("B", "202104", "x", 20.0, 2, 0), ("B", "202104", "x", 20.0, 2, 1)]
    assert (
        merge_and_get_totals(*latest_rows)
        == merge_and_get_totals(*latest_rows)
        == [1.0, 3.0, 20.0, 20.0]
    )
    assert merge_and_get_totals(
        ("B", "202104", "x", 10.0, 1, 0), ("B", "202105", "z", 11.0, 1, 1)
    ) == [1.0, 3.0, 11.0, 20.0, 20.0]
    assert get_q1_files() == q1_files_before


def test_compaction_deduplicates_and_is_idempotent(spark, warehouse):
    unique_rows = [
        ("B", "202101", "x", None),
        (None, "202113", "x", 1.0),
        ("B", "202101", "X", None),
    ]
    append_rows(
        warehouse, CHARGES, create_local_df(spark, unique_rows * 3, CHARGES.ddl)
    )
    for _ in range(2):
        write_compacted(warehouse, CHARGES, warehouse.read("charges"))
        assert_rows(warehouse.read("charges").select(*CHARGES.columns), unique_rows)
    assert column(warehouse, "charges", "quarter") == ["2021Q1", "2021Q1", "unknown"]


def test_bucketed_table_aggregates_without_shuffle_and_spreads_hot_key_across_files(
    spark, warehouse
):
    skewed_df = spark.range(0, 3000, 1, 8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) as note", "'top' as shelf"
    )
    write_bucketed_tables(warehouse, {NOTES: skewed_df}, ["shelf", "note"], buckets=8)
    bucketed_df = warehouse.read("notes")
    assert "Exchange" not in get_final_plan(
        aggregate_by_key(bucketed_df, ["shelf", "note"], False, F.count("*"))
    )
    assert_rows(
        aggregate_by_key(bucketed_df, ["shelf", "note"], True, F.count("*")),
        [("top", "hot", 1000)],
    )
    assert "Bucketed: false" in get_final_plan(
        aggregate_by_key(bucketed_df, ["shelf", "note"], True, F.count("*"))
    )
    assert (
        bucketed_df.filter("not hot_key").select(F.input_file_name()).distinct().count()
        == 8
    )
    assert (
        bucketed_df.filter("hot_key").select(F.input_file_name()).distinct().count() > 2
    )
