import random
import re
from collections import Counter

from feedworks.llm import queries
from feedworks.llm.pii import PII_KINDS, find_pii, redact
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    read_sample_rows,
    sha256,
)

# All addresses and numbers in this file, including their obfuscated forms, are synthetic test data.
OBFUSCATED_PII_CASES = [
    ("email", "jane.roe [at] example [dot] org"),
    ("email", "jane(AT)mail(.)example(.)org"),
    ("email", "jane dot roe at example dot com"),
    ("email", "jane_at_example_dot_com"),
    ("email", "jane99 at example.com"),
    ("email", "jane at example dot it"),
    ("email", "jane at mail dot example dot museum"),
    ("email", "jane AT example.com"),
    ("email", "jаnе@ехаmple.com"),
    ("email", "jаne@example.com"),
    ("email", "ｊａｎｅ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
    ("email", "ja​ne​@example­.com"),
    ("email", "𝐣𝐚𝐧𝐞 (аt) example.com"),
    ("email", "j a n e @ e x a m p l e . c o m"),
    ("email", "jane&#64;example&#x2e;com"),
    ("email", "jane%40example.com"),
    ("email", "jane-at-my-example-dot-com"),
    ("email", "jane  AT  example   DOT   com"),
    ("email", "jane@ example.com"),
    ("email", "jane.roe @example.com"),
    ("email", "jane@example . com"),
    ("email", "jeanne arobase exemple point fr"),
    ("email", "josé@bücher.example"),
    ("ip", "192 . 0 . 2 . 17"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot one"),
    ("ip", "192.0.2.one"),
    ("ip", "l92.O.2.I7"),
    ("ip", "١٩٢.٠.٢.١"),
    ("card", "four one one one 1111 1111 11 one-one"),
    ("card", "vier eins eins eins " + " ".join(["eins"] * 12)),
    ("card", "④111\xa01111‑1111 １１１１"),
    ("phone", "+1 555 O1O 9999"),
    ("phone", "plus one triple five oh one oh double nine double 9"),
    ("phone", "plus one, five five five, oh one oh, nine nine nine nine"),
    ("phone", "＋1 (555) zéro un zéro-9999"),
]
NON_PII_TEXTS = [
    "It is for sale at example.com, one of two or three shops.",
    "Look at the dot matrix printer at noon.",
    "Il y a un, deux ou trois chats, plus un chien.",
    "Version 1.2.3 cost 300.400.500.600 in 4111111111111112 steps.",
    "Привет, как дела?",
    "Follow @example.com or pay-at-home.com for a polka-dot-dress &#38; 50%40.5 off.",
    "A double one, the point de vue, and s p a c e d l e t t e r s @ noon .",
]


def passes_luhn(digits):
    values = [
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    ]
    return sum(value - 9 * (value > 9) for value in values) % 10 == 0


def reference_spans(text):
    def extract_digits(match):
        return re.sub("[^0-9]", "", match)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_unobfuscated_spans_match_reference_patterns(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "_",
        "@",
        "@b.c",
        ".",
        ".1",
        ".0255",
        "256",
        "4111 1111",
        "1",
        " ",
        "-",
        "+1",
        "(",
        "😀",
        " one ",
        "а",
    ]
    rows = [(doc_id, "".join(rng.choices(fragments, k=60))) for doc_id in range(2000)]
    kind_counts = Counter()
    for row in find_pii(documents(spark, rows)).collect():
        unobfuscated_spans = [
            span[:3] for span in row.personal_data if not span.disguised
        ]
        assert unobfuscated_spans == reference_spans(row.text), row.text
        kind_counts.update(kind for kind, _, _ in unobfuscated_spans)
    assert set(kind_counts) == set(PII_KINDS)


def test_detects_obfuscated_pii_at_original_offsets(spark):
    texts = [
        f"İ ﬁnd​ two [dot] 😀 so: {value}; more" for _, value in OBFUSCATED_PII_CASES
    ]
    for row in find_pii(documents(spark, enumerate(texts))).collect():
        actual = [
            (span.kind, row.text[span.start : span.end])
            for span in row.personal_data
            if span.disguised
        ]
        assert actual == [OBFUSCATED_PII_CASES[row.doc_id]]


def test_non_pii_and_edge_case_rows_are_unchanged(spark):
    long_texts = [
        "1" * 200_000,
        "a" * 200_000 + "@",
        "9" * 5000 + ".1.1.1",
        "one " * 9000,
    ]
    rows = [*enumerate(NON_PII_TEXTS + long_texts), *make_edge_case_rows()]
    actual = redact(find_pii(documents(spark, rows))).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert all(row.personal_data == [] for row in actual)
    assert_extra_columns_preserved(actual)


def test_redaction_replaces_all_pii_with_placeholders(spark):
    expected_by_text = {
        "Mail jane [at] example [dot] org or call +1 (555) 010-9999.": "Mail <EMAIL> or call <PHONE>.",
        "from 192.0.2.4 4111111111111111 é": "from <IP> <CARD> é",
        "jаne@example.com, root@192.0.2.1": "<EMAIL>, <EMAIL>",
    }
    assert [
        row.text
        for row in sorted(
            redact(documents(spark, enumerate(expected_by_text))).collect()
        )
    ] == list(expected_by_text.values())


def test_empty_input_returns_no_rows(spark):
    assert redact(find_pii(documents(spark, []))).collect() == []


def test_report_matches_reference_patterns(spark, sample_dir):
    expected = []
    for doc_id, text in read_sample_rows(sample_dir):
        spans = reference_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        expected.append(
            (
                doc_id,
                *(serialized_spans.count(kind) for kind in PII_KINDS),
                sha256(serialized_spans),
                serialized_spans,
                0,
            )
        )
    assert sorted(
        map(tuple, queries.personal_data(spark, sample_dir).collect())
    ) == sorted(expected)
