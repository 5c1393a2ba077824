import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedworks.frames import create_local_df
from feedworks.llm import bpe
from feedworks.llm.frames import materialize_to_storage
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    assert_extra_columns_preserved,
    read_sample_rows,
    sha256,
)
from tests.support.tables import get_sample_dir

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def folder():
    return get_sample_dir("sf0.001")


def test_each_stage_handles_its_injected_documents(spark, folder):
    rows = read_sample_rows(
        folder, columns=["doc_id", "text", "lang", "source", "n_chars"]
    )
    words = [
        word
        for row in rows
        if row[2] == "en"
        for word in row[1].split()
        if word.isalpha()
    ]
    original_text, contaminated_text, pii_text, null_id_text, long_text = (
        " ".join(words[start::61]) for start in range(5)
    )
    _, benchmark_text = read_sample_rows(folder, "benchmark", ["item_id", "text"])[0]
    injected_docs = {
        1001: "これは別の言語で書かれた文章です" * 5,
        1002: None,
        1003: "",
        1004: original_text,
        1005: f"{original_text} the",
        1006: f"{contaminated_text} {benchmark_text}",
        # The email address is synthetic test data.
        1007: f"{pii_text} jane [at] example [dot] org",
        1008: f"{long_text} " * 30,
        None: null_id_text,
    }
    rows += [
        (doc_id, text, None, None, None)
        for doc_id, text in [*injected_docs.items(), (1004, original_text)]
    ]
    extra_columns = [
        *CONFLICTING_COLUMN_NAMES.split(),
        "score",
        "rejected",
        "passages",
        "item_ids",
        "n_words",
        "personal_data",
    ]
    docs_df = create_local_df(spark, rows, DOCUMENT_SCHEMA).withColumns(
        {name: F.lit(name) for name in extra_columns}
    )

    expected_ids_by_stage = [
        [0, 1004, 1004, 1005, 1006, 1007, 1008],
        [0, 1004, 1006, 1007, 1008],
        *[[0, 1004, 1007, 1008]] * 2,
    ]
    for (_, stage), expected_ids in zip(
        corpus_pipeline.STAGES[:-1], expected_ids_by_stage, strict=True
    ):
        input_df = docs_df
        docs_df = materialize_to_storage(stage(spark, docs_df, folder))
        output_rows = docs_df.collect()
        assert docs_df.dtypes == input_df.dtypes
        assert (
            sorted(row.doc_id or 0 for row in output_rows if row.source is None)
            == expected_ids
        )
        assert len(output_rows) >= 0.85 * input_df.count()
        assert_extra_columns_preserved(output_rows)
    texts = {row.doc_id: row.text for row in output_rows}
    assert (texts[1004], texts[1007]) == (original_text, f"{pii_text} <EMAIL>")
    assert all(row.n_chars == len(row.text) for row in output_rows)

    decoded_rows = bpe.decode(
        corpus_pipeline.tokenize(spark, docs_df, folder), bpe.Vocabulary.load()
    ).collect()
    assert {row.doc_id: row.decoded for row in decoded_rows} == texts
    assert all(
        (row.n_tokens, row.decoded_sha256) == (len(row.token_ids), sha256(row.decoded))
        for row in decoded_rows
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    create_local_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_local_df(spark, [], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (tokens_df.columns, tokens_df.count()) == (
        ["doc_id", "token_ids", "n_tokens", "decoded_sha256"],
        0,
    )
