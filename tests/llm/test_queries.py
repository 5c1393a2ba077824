"""Every report gives one row per document of a folder with odd rows, and none for an empty folder."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedworks.frames import create_local_df
from feedworks.llm import queries
from feedworks.session import run_concurrently
from tests.llm.support import documents, make_edge_case_rows

REPORTS = (
    queries.language_id,
    queries.personal_data,
    queries.toxicity_scores,
    queries.near_duplicate_documents,
    queries.benchmark_overlap,
    queries.training_shards,
    queries.token_digests,
    queries.repeated_passages,
)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_reports_have_a_row_per_document(spark, tmp_path, rows):
    sometimes = F.when(F.col("doc_id") % 2 == 1, "xx")
    tables = {
        "documents": documents(spark, rows).withColumns(
            dict.fromkeys(["lang", "source", "held_out"], sometimes)
        ),
        "labels": documents(spark, rows).selectExpr(
            "doc_id", "int(nullif(doc_id % 3, 2)) as toxic"
        ),
        "benchmark": create_local_df(spark, rows[:4], "item_id bigint, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")

    def check(name, report):
        found = report(spark, str(tmp_path)).collect()
        assert Counter(row.doc_id for row in found) == Counter(
            doc_id for doc_id, _ in rows
        ), name

    run_concurrently(spark, check, {report.__name__: report for report in REPORTS})
