import itertools
import math
import random
import re
from collections import Counter

import pytest

from feedworks.frames import create_local_df
from feedworks.llm import queries
from feedworks.llm.toxicity import (
    ENGLISH_LEXICON,
    THRESHOLD,
    Lexicon,
    train_lexicon,
    score_toxicity,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    prose,
    read_sample_rows,
)
from tests.support.tables import get_sample_dir

# These insults and their obfuscated spellings are synthetic test data.
TERMS_BY_TEXT = {
    "You IDIOTS!!": ["idiot*"],
    "what a m0r0n, so 5tup1d": ["moron", "stupid"],
    "$cum and tr@sh$$$ and a 1oser": ["loser", "scum", "trash"],
    "раthеtic ｃｌｏｗｎ wor​th­less": ["clown", "pathetic", "worthless"],
    "Shut...\n UP": ["shut up"],
    "An oxymoron in the trashy 5000 scumble": [],
    "Put it in the tr4sh cans; there are no stupid questions.": [],
    "Pond scum, you scum": ["scum"],
    "you are stupid!Really": ["stupid"],
    "stup!d, really": ["stupid"],
}


def score_texts(spark, texts, lexicon=ENGLISH_LEXICON):
    return sorted(score_toxicity(documents(spark, enumerate(texts)), lexicon).collect())


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, toxic int")


def test_matches_obfuscated_terms_and_skips_exceptions(spark):
    for row in score_texts(spark, TERMS_BY_TEXT):
        assert row.toxic_terms == TERMS_BY_TEXT[row.text]
        assert (row.score >= THRESHOLD) == bool(row.toxic_terms)


def test_score_depends_on_term_weight_and_text_length(spark):
    lexicon = Lexicon({"zork*": 2.0, "zorkish": 6.0, "ass": 9.0})
    texts = [
        "455",
        "zork",
        "zorkish",
        f"{prose(1, 99)} zorkish",
        f"{prose(1, 9000)} zorkish",
    ]
    no_match, low_weight, high_weight, medium_text, long_text = (
        row.score for row in score_texts(spark, texts, lexicon)
    )
    assert no_match < long_text < low_weight < medium_text < high_weight
    assert medium_text == pytest.approx(0.2689, abs=1e-4)


def reference_toxicity_result(text, lexicon):
    """Return the expected score and matched terms by testing every phrase at every word position."""
    words = text.split()

    def find_matches(start, phrases):
        suffix = " ".join(words[start:]) + " "
        return [
            phrase
            for phrase in phrases
            if re.match(phrase.replace("*", r"\w*") + " ", suffix)
        ]

    def end_offset(start, phrase):
        return len(" ".join([*words[:start], phrase.rstrip("*")]))

    matched_terms, exception_end = [], 0
    for start in range(len(words)):
        exception_end = max(
            [
                exception_end,
                *(
                    end_offset(start, phrase)
                    for phrase in find_matches(start, lexicon.exceptions)
                ),
            ]
        )
        if terms := [
            term
            for term in find_matches(start, lexicon.weights)
            if end_offset(start, term) > exception_end
        ]:
            matched_terms.append(
                max(
                    terms,
                    key=lambda term: (lexicon.weights[term], end_offset(start, term)),
                )
            )
    log_odds = (
        sum(map(lexicon.weights.get, matched_terms)) * 100 / (100 + len(words)) - 4
    )
    return pytest.approx(1 / (1 + math.exp(-log_odds))), sorted(set(matched_terms))


def test_scores_and_tie_breaking_match_brute_force(spark):
    lexicon = Lexicon(
        {"ab": 1.0, "ab*": 1.0, "ab cd": 1.0, "cd ef": 2.0, "ef*": 0.5},
        ["cd ab", "ef ab*"],
    )
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices(["ab", "abc", "cd", "ef", "efg", "x"], k=size % 12))
        for size in range(400)
    ]
    for row in score_texts(spark, texts, lexicon):
        assert (row.score, row.toxic_terms) == reference_toxicity_result(
            row.text, lexicon
        ), row.text


def test_matches_and_learns_terms_in_script_without_spaces(spark):
    assert [
        row.toxic_terms
        for row in score_texts(
            spark, ["你是白痴吗", "白天痴迷"], Lexicon({"白痴": 9.0})
        )
    ] == [["白痴"], []]
    rng = random.Random(2)
    cjk_chars = [chr(0x4E00 + offset) for offset in range(500)]
    rows = [
        (
            n,
            "".join(rng.choices(cjk_chars, k=30))
            + ("白痴" if n % 4 == 0 else "白天痴迷"),
        )
        for n in range(120)
    ]
    lexicon = train_lexicon(
        documents(spark, rows), labels(spark, [(n, int(n % 4 == 0)) for n, _ in rows])
    )
    assert [
        row.score >= THRESHOLD
        for row in score_texts(spark, ["你是白痴吗", "白天痴迷"], lexicon)
    ] == [True, False]


def test_training_keeps_all_discriminative_terms(spark):
    words = sorted(
        {
            "".join(letters)
            for letters in itertools.product("bcdfghjkmnpqrstvwxz", repeat=3)
        }
    )
    rows = [(n, " ".join([*words * (n < 8), f"text{'x' * n}"])) for n in range(40)]
    lexicon = train_lexicon(
        documents(spark, rows), labels(spark, [(n, int(n < 8)) for n, _ in rows])
    )
    assert len(words) > 5000 and set(words) <= set(lexicon.weights)


def test_edge_case_rows_get_minimum_score(spark):
    actual = score_toxicity(documents(spark, make_edge_case_rows())).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        make_edge_case_rows()
    )
    assert {(round(row.score, 3), *row.toxic_terms) for row in actual} == {(0.018,)}
    assert_extra_columns_preserved(actual)
    assert (
        score_texts(spark, []) == []
        and score_texts(spark, ["idiot"], Lexicon({}))[0].toxic_terms == []
    )


def test_learns_terms_in_unknown_language(spark):
    insults = ["wyrxa", "wyrxum", "quoch"]
    rows = [
        (n, prose(n, 60) + f" {insults[n % 3]} {insults[n % 2]}" * (n % 5 == 0))
        for n in range(300)
    ]
    labels_df = labels(
        spark,
        [
            *((n, int(n % 5 == 0)) for n in range(300)),
            (0, 1),
            (None, 1),
            (1000, 0),
            (1001, None),
        ],
    )
    lexicon = train_lexicon(documents(spark, rows + make_edge_case_rows()), labels_df)
    texts = [
        f"{prose('new', 60)} {suffix}"
        for suffix in ("", "qu0ch quoch", "wyrxing wyrxed", "idiot moron")
    ]
    assert [row.score >= THRESHOLD for row in score_texts(spark, texts, lexicon)] == [
        False,
        True,
        True,
        True,
    ]


def test_learns_term_repeated_in_few_documents_among_many_known_insults(spark):
    suffixes = (
        ["wyrxa wyrxum wyrxa"] * 3
        + ["you idiot, you moron"] * 60
        + ["wyrxa"] * 4
        + [""] * 233
    )
    rows = [
        (doc_id, f"{prose(doc_id, 60)} {suffix}")
        for doc_id, suffix in enumerate(suffixes)
    ]
    lexicon = train_lexicon(
        documents(spark, rows),
        labels(spark, [(doc_id, int(doc_id < 63)) for doc_id, _ in rows]),
    )
    texts = [
        f"{prose('new', 60)} {suffix}" for suffix in ("wyrxa", "wyrxum wyrxa wyrxum")
    ]
    assert [row.score >= THRESHOLD for row in score_texts(spark, texts, lexicon)] == [
        False,
        True,
    ]


def test_training_adds_no_terms_when_base_lexicon_has_no_false_negatives(spark):
    lexicon = train_lexicon(
        documents(spark, [(1, "idiot"), (2, "hello")]), labels(spark, [(1, 1), (2, 0)])
    )
    assert set(lexicon.weights) == set(ENGLISH_LEXICON.weights)


def test_training_returns_base_lexicon_when_a_class_is_missing(spark):
    assert train_lexicon(documents(spark, []), labels(spark, [])) == ENGLISH_LEXICON
    assert (
        train_lexicon(documents(spark, [(1, "a")]), labels(spark, [(1, 1)]))
        == ENGLISH_LEXICON
    )


def test_toxicity_scores_query_is_accurate_on_held_out_documents(spark):
    data_dir = get_sample_dir("sf0.1")
    true_labels = dict(read_sample_rows(data_dir, "labels", ["doc_id", "toxic"]))
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    confusion_matrix = Counter(
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in true_labels
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
