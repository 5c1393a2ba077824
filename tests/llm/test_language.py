import math
import random
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedworks.frames import create_local_df
from feedworks.llm import language, queries
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    read_sample_rows,
)

# Syllables of the synthetic test languages, one string per script. "cc" and "unknown" each use two scripts.
SYLLABLES = {
    "aa": ["ka ki ku na ni mo ro ta shi tsu"],
    "bb": ["str ung sch ein cht ver ge ber lich pf"],
    "cc": ["za vje dje pri slo ost lju ča", "за вје дје при сло ост љу ча"],
    "unknown": ["qy xw yq wyx qow xyd", "αλ φα βη τα γα μα"],
}


def make_language_text(lang, seed, num_words):
    rng = random.Random(seed)
    syllables = SYLLABLES[lang][seed % len(SYLLABLES[lang])].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_labelled_df(spark, rows):
    return create_local_df(
        spark, rows, "doc_id bigint, text string, lang string"
    ).withColumn("draw", F.lit("in the way"))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, make_language_text(lang, doc_id, 60), lang)
        for doc_id, lang in enumerate(["aa", "bb", "cc"] * 40)
    ]
    rows += [rows[0], (None, rows[1][1], "bb"), (200, None, "aa"), (201, "12", "zz")]
    rows.append((202, make_language_text("unknown", 0, 9), None))
    return language.fit(make_labelled_df(spark, rows), examples_per_language=30)


def test_identifies_known_languages_and_rejects_unknown_at_any_length(spark, model):
    cases = [
        (lang, num_words)
        for lang in SYLLABLES
        for num_words in (4, 4, 40, 40, 20_000, 20_000)
    ]
    rows = [
        (doc_id, make_language_text(lang, 1000 + doc_id, num_words).title())
        for doc_id, (lang, num_words) in enumerate(cases)
    ]
    for row in language.identify_language(documents(spark, rows), model).collect():
        lang, _ = cases[row.doc_id]
        assert row.rejected == (lang == "unknown")
        assert row.lang_pred in (("aa", "bb", "cc") if row.rejected else (lang,))
        assert 0 <= row.score <= 1


def test_each_script_of_a_language_gets_its_own_centroid(spark, model):
    rows = [(seed, make_language_text("cc", seed, 200)) for seed in (500, 501)]
    assert all(
        row.score > 0.9
        for row in language.identify_language(documents(spark, rows), model).collect()
    )


@pytest.mark.parametrize("rare", [30, 2])
def test_underrepresented_script_is_not_rejected(spark, rare):
    # Odd seeds select the second script.
    rows = [
        (doc_id, make_language_text("cc", 2 * doc_id + (doc_id < rare), 60), "cc")
        for doc_id in range(1000)
    ]
    held_out_df = documents(
        spark,
        [(seed, make_language_text("cc", seed, 60)) for seed in range(5000, 5040)],
    )
    assert (
        language.filter_known_languages(
            held_out_df, language.fit(make_labelled_df(spark, rows))
        ).count()
        == 40
    )


def reference_unit_vector(weights):
    norm = math.hypot(*weights.values())
    return Counter({ngram: weight / norm for ngram, weight in weights.items()})


def reference_ngrams(text):
    words = [f" {word} " for word in text.split()]
    ngrams = (
        word[start : start + n]
        for word in words
        for n in (1, 2, 3)
        for start in range(len(word) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def test_scores_match_tf_idf_cosine_similarity_and_ties_pick_first_language(spark):
    examples = {
        lang: [make_language_text(lang, seed, 30) for seed in range(5)]
        for lang in ("aa", "bb")
    }
    examples["twin of aa"] = examples["aa"]
    rows = [(text, lang) for lang, texts in examples.items() for text in texts]
    doc_frequencies = Counter(
        ngram for text, _ in rows for ngram in reference_ngrams(text)
    )

    def vectorize(text):
        idf = {
            ngram: 1 + math.log((1 + len(rows)) / (1 + doc_frequencies[ngram]))
            for ngram in reference_ngrams(text)
        }
        return reference_unit_vector(
            {
                ngram: (1 + math.log(count)) * idf[ngram]
                for ngram, count in reference_ngrams(text).items()
            }
        )

    model = language.fit(
        make_labelled_df(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)]),
        centroids_per_language=1,
    )
    held_out_df = documents(
        spark,
        [
            (doc_id, make_language_text(lang, 77, 40))
            for doc_id, lang in enumerate(["aa", "bb"])
        ],
    )
    for row, lang in zip(
        sorted(language.identify_language(held_out_df, model).collect()),
        ["aa", "bb"],
        strict=True,
    ):
        centroid = reference_unit_vector(sum(map(vectorize, examples[lang]), Counter()))
        cosine = sum(
            weight * centroid[ngram] for ngram, weight in vectorize(row.text).items()
        )
        # Allow for a hash collision between two of the 430 n-grams in these texts.
        assert (row.lang_pred, row.score) == (lang, pytest.approx(cosine, abs=0.01))


def test_prediction_uses_full_text(spark, model):
    text = f"{'kaki nani ' * 2000} {make_language_text('bb', 1, 30_000)}"
    assert (
        language.identify_language(documents(spark, [(1, text)]), model)
        .first()
        .lang_pred
        == "bb"
    )


def test_texts_without_letters_are_undetermined(spark, model):
    docs_df = documents(spark, [*make_edge_case_rows(), (1, "² _ 12 !")])
    predictions = language.identify_language(docs_df, model).collect()
    assert Counter((row.doc_id, row.text) for row in predictions) == Counter(
        tuple(row[:2]) for row in docs_df.collect()
    )
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred != "und"
            if has_letter
            else (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
        )
    assert_extra_columns_preserved(predictions)
    filtered_df = language.filter_known_languages(docs_df, model)
    assert (filtered_df.columns, filtered_df.count()) == (
        docs_df.columns,
        sum(not row.rejected for row in predictions),
    )


def test_model_fit_on_empty_input_rejects_only_texts_without_letters(spark, model):
    predictions_df = language.identify_language(
        documents(spark, [(1, "word"), (2, None)]),
        language.fit(make_labelled_df(spark, [])),
    )
    assert [
        (row.lang_pred, row.rejected) for row in sorted(predictions_df.collect())
    ] == [("und", False), ("und", True)]
    assert language.identify_language(documents(spark, []), model).collect() == []


def test_report_is_accurate_on_held_out_documents(spark, sample_dir):
    true_labels = dict(read_sample_rows(sample_dir, columns=["doc_id", "lang"]))
    rows = queries.language_id(spark, sample_dir).collect()
    held_out_rows = [row for row in rows if row.held_out]
    assert len(rows) == len(true_labels) and 0.2 < len(held_out_rows) / len(rows) < 0.3
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in held_out_rows
    ) >= 0.97 * len(held_out_rows)
    assert sum(row.rejected for row in rows) <= 0.01 * len(rows)


def test_nfc_and_nfd_text_get_the_same_prediction(spark, model):
    rows = enumerate(
        unicodedata.normalize(form, "čača začaju lječa") for form in ("NFC", "NFD")
    )
    composed, decomposed = (
        language.identify_language(documents(spark, rows), model)
        .select("lang_pred", "score")
        .collect()
    )
    assert composed == decomposed
