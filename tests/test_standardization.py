"""Test standardization rules on known examples and against row-by-row reference implementations on full tables."""

import random
import sys
import unicodedata
from datetime import date

import pytest
from pyspark.sql import functions as F

from feedworks.frames import create_local_df
from feedworks.functions import codes, dates, numbers, text
from feedworks.functions.provinces import match_province
from feedworks.operators.identity import ID_CLASSES, insurance_number
from feedworks.operators.phones import with_phone
from feedworks.plans import standardization
from feedworks.sources.lookups import MAX_CODE_LIST_ROWS, collect_code_list
from tests.support import plain_rules as rules
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import read_rows

EXAMPLES = {
    text.scrub: {
        " N/A ": None,
        "#REF!": None,
        "\xa0a b\t": "a b",
        "0": "0",
        "NA": "NA",
        ",": None,
    },
    text.strip_punctuation: {
        "123.0": "123",
        "1,234.00": "1234",
        "1.000": "1000",
        "1.5": "15",
        "a   b": "a  b",
    },
    text.title_case: {
        "p.đrin 12a": "P.Đrin 12A",
        "O'BRIEN  x": "O'Brien  X",
        "e\u0301a": "E\u0301A",
    },
    text.name_key: {
        "Đặng  Thị ÁNH": "dangthianh",
        "Da\u0323\u0306ng": "dang",
        "none": None,
    },
    dates.day_first_date: {
        "1/2/2020": date(2020, 2, 1),
        "2020-2-1 7:05": date(2020, 2, 1),
        "2/13/2020": None,
    },
    dates.month_label: {
        "202107": "202107",
        "2021-07-15": "202107",
        "202213": "202213",
        "abc": None,
    },
    dates.quarter_of: {
        "202203": "2022Q1",
        "202210": "2022Q4",
        "202213": None,
        "x": None,
    },
    codes.pay_type: {
        "Trả trước": "prepaid",
        "TS": "postpaid",
        "post_paid": "postpaid",
        "x": None,
    },
    codes.gender: {"Nam": "M", "Nữ": "F", "1": None},
    codes.birth_year: {
        "1990.0": "1990",
        "1930": None,
        "1931": "1931",
        "2029": "2029",
        "2030": None,
    },
    numbers.parse_count: {
        "2.5": 3,
        "-2.5": -3,
        "12.0": 12,
        "9007199254740993": 2**53 + 1,
        "1e19": None,
        "x": None,
    },
    numbers.parse_amount: {"-.5e1": -5.0, "1e400": None, "NaN": None, "1d": None},
    insurance_number: {
        "1234567": "0001234567",
        "1234567ab": "0001234567AB",
        "12345678901": None,
        "123456ab": None,
    },
}


def texts(spark, values):
    return create_local_df(spark, [(value,) for value in values], "given string")


@pytest.mark.parametrize("rule", EXAMPLES, ids=lambda rule: rule.__name__)
def test_rule_matches_examples(spark, rule):
    cases = {**EXAMPLES[rule], None: None}
    assert (
        dict(collect_rows(texts(spark, cases).select("given", rule("given")))) == cases
    )


def test_text_rules_match_reference_on_random_strings(spark):
    rng = random.Random(1)
    values = [
        "".join(rng.choices("aZđĐềỢ\u0301 \t\xa0.,0'-\uffff😀", k=rng.randrange(9)))
        for _ in range(3000)
    ]
    spark_rules = (
        text.scrub,
        text.strip_punctuation,
        text.title_case,
        text.fold_accents,
        text.name_key,
    )
    reference_rules = (
        rules.scrub,
        rules.strip,
        rules.title,
        rules.unaccent,
        rules.name_key,
    )
    result_df = texts(spark, values).select(
        "given", *(rule("given") for rule in spark_rules)
    )
    assert_rows(
        result_df,
        [(value, *(rule(value) for rule in reference_rules)) for value in values],
    )


def test_phones_with_random_repeated_prefixes_match_reference(
    spark, lookups, sample_dir
):
    rng = random.Random(2)
    values = [
        "".join(
            rng.choices(["0", "84", "84004"], k=rng.randrange(4))
            + rng.choices("0123456789", k=length)
        )
        for length in rng.choices(range(5, 12), k=4000)
    ]
    result_df = with_phone(
        texts(spark, values),
        "given",
        lookups.prefixes,
        number="a",
        strict="b",
        line_type="c",
    )
    assert_rows(
        result_df,
        [(value, *rules.get_lookup_rules(sample_dir).phone(value)) for value in values],
    )


def test_earlier_fuzzy_province_match_takes_precedence_over_later_exact_match(spark):
    spellings = {
        "hai phong": "Hải Phòng",
        "ha noi": "Hà Nội",
        "ho chi minh": "HCM",
        "abcdefga": "A",
        "abcdefgb": "B",
    }
    cases = {
        "Quận 1, TP. Hồ Chí Minh": "HCM",
        "Ho Chi Minh, Hai Phog": "Hải Phòng",
        "Hà Nội, Việt Nam": None,
        "abcdefgx": "B",
        None: None,
    }
    assert (
        dict(
            collect_rows(
                texts(spark, cases).select("given", match_province("given", spellings))
            )
        )
        == cases
    )


def test_format_byte_size_rounds_half_to_even(spark):
    cases = {
        0: "0 bytes",
        1024: "1024 bytes",
        1152: "1.12 KB",
        1408: "1.38 KB",
        2**20: "1024.00 KB",
        5 * 2**40: "5120.00 GB",
    }
    sizes_df = create_local_df(spark, [(size,) for size in cases], "size bigint")
    assert (
        dict(
            collect_rows(
                sizes_df.select("size", numbers.format_byte_size(F.col("size")))
            )
        )
        == cases
    )


def test_standardize_phones(spark, data_dir):
    lookup_rules = rules.get_lookup_rules(data_dir)
    expected = [
        (row.record_id, *lookup_rules.phone(row.phone))
        for row in read_rows(data_dir, "person_records")
    ]
    assert_rows(standardization.standardize_phones(spark, data_dir), expected)


def test_classify_ids(spark, data_dir):
    lookup_rules = rules.get_lookup_rules(data_dir)
    classified = [
        (row.record_id, *lookup_rules.identity(row.id_no))
        for row in read_rows(data_dir, "person_records")
    ]
    expected = [
        (record_id, code, ID_CLASSES[code][1], id_type)
        for record_id, code, _, id_type in classified
    ]
    assert_rows(standardization.classify_ids(spark, data_dir), expected)


@pytest.mark.parametrize("keep_invalid", [False, True])
def test_standardize_keys_lenient(spark, data_dir, keep_invalid):
    lookup_rules = rules.get_lookup_rules(data_dir)
    expected = []
    for row in read_rows(data_dir, "person_records"):
        inputs = [
            rules.scrub(value)
            for value in (row.phone, row.phone, row.id_no, row.insurance_no)
        ]
        _, phone, id_no, insurance = (rules.bare(value) or "" for value in inputs)
        if match := rules.fits(r"(?:0|84)(\d{9,})", phone):
            phone = match[1]
        if len(phone) == 10 and lookup_rules.listed("old_mobile", phone):
            phone = lookup_rules.migrated(
                lookup_rules.listed("old_mobile", phone)[0], phone
            )
        numeric_id = int(id_no) if rules.fits(r"\d+", id_no) else 0
        results = [
            *(prefix + phone if len(phone) == 9 else None for prefix in ("84", "0")),
            (
                str(numeric_id).zfill(9 if numeric_id < 10**9 else 12)
                if 10**6 <= numeric_id < 10**12
                else None
            ),
            f"{int(insurance):010d}" if rules.fits(r"\d+", insurance) else None,
        ]
        expected.append(
            (
                row.record_id,
                *(
                    result or (original if keep_invalid else None)
                    for result, original in zip(results, inputs)
                ),
            )
        )
    assert_rows(
        standardization.standardize_keys_lenient(spark, data_dir, keep_invalid),
        expected,
    )


def test_scrub_nulls_accepts_custom_placeholders(spark, odd_dir):
    assert (
        standardization.scrub_nulls(spark, odd_dir).filter("fullname = 'NA'").count()
        == 1
    )
    assert (
        standardization.scrub_nulls(spark, odd_dir, ("na",))
        .filter("fullname = 'NA'")
        .isEmpty()
    )


def test_strict_date_parsing_raises_on_invalid_date(spark, odd_dir):
    with pytest.raises(Exception, match="unreadable date in column"):
        standardization.parse_compact_dates(spark, odd_dir, strict=True).collect()


def test_oversized_code_list_is_rejected(spark):
    with pytest.raises(ValueError, match="at most"):
        collect_code_list(spark.range(MAX_CODE_LIST_ROWS + 1), "id")


def test_fold_accents_treats_composed_and_decomposed_characters_equally(spark):
    composed = [
        chr(code)
        for code in range(sys.maxunicode + 1)
        if not unicodedata.is_normalized("NFD", chr(code))
    ]
    forms = [
        (f"x{letter}y", unicodedata.normalize("NFD", f"x{letter}y"))
        for letter in composed
    ]
    folded_df = create_local_df(spark, forms, "one string, other string").select(
        *map(text.fold_accents, ["one", "other"])
    )
    # The JVM may not support the newest combining marks, so only BMP characters are compared with Python.
    for (source, _), (folded, folded_nfd) in zip(
        forms, folded_df.collect(), strict=True
    ):
        assert folded == folded_nfd and (
            source[1] > "\uffff" or folded == rules.unaccent(source)
        ), source


@pytest.mark.parametrize("icu", ["true", "false"])
def test_title_case_uses_full_case_mappings_regardless_of_icu_setting(spark, icu):
    session = spark.newSession()
    session.conf.set("spark.sql.icu.caseMappings.enabled", icu)
    expected = {
        "ßen": "Ssen",
        "ﬁn": "Fin",
        "ǆa": "ǅa",
        "ΟΔΟΣ": "Οδος",
        "ΟΣ Σ ΟΣ.Α": "Ος Σ Οσ.Α",
        "ⅷx Ⓐ": "ⅷX Ⓐ",
    }
    letters = [
        chr(code)
        for code in range(0x2000)
        if unicodedata.category(chr(code)) in ("Lu", "Ll", "Lt")
    ]
    # Skip letters with no case mapping in Python, since Spark's newer Unicode version may define one.
    words = [
        f"{letter}{letter}a-{letter}"
        for letter in letters
        if letter.swapcase() != letter
    ]
    expected |= {word: rules.title(word) for word in words}
    names_df = create_local_df(session, zip(expected), "name string")
    assert dict(names_df.select("name", text.title_case("name")).collect()) == expected
