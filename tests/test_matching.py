"""Test the matching queries against brute-force reference implementations."""

import random
from itertools import combinations, product, takewhile

import pytest

from feedworks.frames import create_local_df
from feedworks.operators.registrations import (
    PRECEDENCE_COLUMNS,
    get_current_registrations,
)
from feedworks.operators.verification import VERIFIED_COLUMNS
from feedworks.plans import matching
from feedworks.plans.defaults import PLACEHOLDER_TOKEN
from tests.support import plain_rules as rules
from tests.support.aes import reveal, token
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import group_rows, read_rows


def join_current_registration(data_dir):
    """Yield each person record with its standardized phone number and current registration, or None if unmatched.

    The current registration is the row with a valid import month that ranks highest by PRECEDENCE_COLUMNS.
    """
    dated_rows = [
        row
        for row in read_rows(data_dir, "subscriber_history")
        if rules.is_month(row.import_month)
    ]
    dated_rows.sort(
        key=lambda row: [
            (getattr(row, name) is not None, getattr(row, name))
            for name in PRECEDENCE_COLUMNS
        ]
    )
    current_by_phone = {row.phone_number: row for row in dated_rows}
    for record in read_rows(data_dir, "person_records"):
        phone = rules.get_lookup_rules(data_dir).phone(record.phone)[0]
        yield record, phone, current_by_phone.get(token(phone))


def compute_name_similarity(left, right):
    left = rules.usable_name_key(left)
    right = rules.usable_name_key(right)
    if left is None or right is None:
        return None, None, None
    distance = rules.levenshtein_distance(left, right)
    max_length = max(len(left), len(right))
    return distance, 1 - distance / max_length, 5 * distance <= max_length


def compute_address_scores(data_dir, left, right):
    levels = zip(*map(rules.get_lookup_rules(data_dir).split, (left, right)))
    level_matches = [
        a is not None and rules.unaccent(a) == rules.unaccent(b) for a, b in levels
    ]
    return tuple(
        sum(takewhile(bool, matches))
        for matches in (level_matches, level_matches[::-1])
    )


def get_phone_sheet_pairs(data_dir):
    rows = [
        row
        for row in read_rows(data_dir, "carrier_directory")
        if row.sheet.lower() not in ("sai số", "trùng số")
    ]
    return {
        (rules.get_lookup_rules(data_dir).phone(row.msisdn)[0], row.sheet)
        for row in rows
    }


def test_directory_numbers(spark, data_dir):
    assert_rows(
        matching.directory_numbers(spark, data_dir), get_phone_sheet_pairs(data_dir)
    )


def test_enrich_carrier(spark, data_dir):
    entries_by_phone = group_rows(
        (row for row in get_phone_sheet_pairs(data_dir) if row[0] is not None),
        lambda row: row[0],
    )
    expected = []
    for raw_phone in {row.phone for row in read_rows(data_dir, "person_records")} - {
        None
    }:
        phone = rules.get_lookup_rules(data_dir).phone(raw_phone)[0]
        expected += [
            (raw_phone, *entry)
            for entry in entries_by_phone.get(phone, [(phone, None)])
        ]
    assert_rows(matching.enrich_carrier(spark, data_dir), expected)


def test_resolve_province(spark, data_dir):
    lookup_rules = rules.get_lookup_rules(data_dir)
    expected = [
        (row.record_id, lookup_rules.province(row.address))
        for row in read_rows(data_dir, "person_records")
    ]
    assert_rows(matching.resolve_province(spark, data_dir), expected)


def test_split_address(spark, data_dir):
    expected = []
    for row in read_rows(data_dir, "person_records"):
        parts = rules.get_lookup_rules(data_dir).split(row.address)[::-1]
        expected.append((row.record_id, *parts, ", ".join(filter(None, parts)) or None))
    assert_rows(matching.split_address(spark, data_dir), expected)


def test_match_name_pairs(spark, data_dir):
    pairs = [
        (record, registration)
        for record, _, registration in join_current_registration(data_dir)
        if registration
    ]
    expected = [
        (
            record.record_id,
            *compute_name_similarity(record.fullname, registration.fullname),
        )
        for record, registration in pairs
    ]
    assert_rows(matching.match_name_pairs(spark, data_dir), expected)


def test_score_address_pairs(spark, data_dir):
    pairs = [
        (record, registration)
        for record, _, registration in join_current_registration(data_dir)
        if registration
    ]
    expected = [
        (
            record.record_id,
            *compute_address_scores(data_dir, record.address, registration.address),
        )
        for record, registration in pairs
    ]
    assert_rows(matching.score_address_pairs(spark, data_dir), expected)


def test_verify_identity(spark, data_dir):
    def sql_equals(left, right):
        return None if left is None or right is None else left == right

    expected = []
    for record, phone, registration in join_current_registration(data_dir):
        if registration is None:
            expected.append(
                (
                    record.record_id,
                    "unregistered" if phone else "no_number",
                    *[None] * 5,
                )
            )
            continue
        checks = (
            sql_equals(
                token(rules.get_lookup_rules(data_dir).identity(record.id_no)[1]),
                registration.idcard,
            ),
            sql_equals(
                rules.day_first(rules.scrub(record.birth_date)), registration.dob
            ),
            compute_name_similarity(record.fullname, registration.fullname)[2],
            compute_address_scores(data_dir, record.address, registration.address)[0],
        )
        expected.append((record.record_id, "checked", registration.carrier, *checks))
    assert_rows(matching.verify_identity(spark, data_dir), expected)


@pytest.mark.parametrize(
    "columns", [VERIFIED_COLUMNS, ["pay_type", "carrier"], ["dob"], []]
)
def test_current_registrations_column_subset_matches_full_result(spark, columns):
    # Synthetic rows, each duplicated, that tie on null, empty and non-empty values at every precedence level.
    values = product(
        [None, "202101", "202102"], *[[None, "", "x"]] * (len(PRECEDENCE_COLUMNS) - 1)
    )
    rng = random.Random(13)
    rows = [(rng.choice([None, *range(300)]), *row) for row in values]
    history_df = create_local_df(
        spark,
        2 * rows,
        ", ".join(
            ["phone_number int", *(f"{name} string" for name in PRECEDENCE_COLUMNS)]
        ),
    )
    expected_df = get_current_registrations(history_df).select("phone_number", *columns)
    assert_rows(
        get_current_registrations(history_df, columns), collect_rows(expected_df)
    )


def test_near_duplicate_people(spark, data_dir):
    rows = [
        row
        for row in read_rows(data_dir, "subscriber_history")
        if row.dob and row.province is not None
    ]
    expected = []
    for blocking_key, block_rows in group_rows(
        rows, lambda row: (row.dob, row.province)
    ).items():
        rows_by_name = group_rows(
            block_rows, lambda row: rules.usable_name_key(row.fullname)
        )
        for pair in combinations(sorted(rows_by_name.keys() - {None}), 2):
            if (distance := rules.levenshtein_distance(*pair)) <= 2:
                expected.append(
                    (
                        *blocking_key,
                        *pair,
                        distance,
                        *(
                            len({row.phone_number for row in rows_by_name[key]})
                            for key in pair
                        ),
                    )
                )
    assert_rows(matching.near_duplicate_people(spark, data_dir), expected)


def test_identity_clusters(spark, data_dir):
    rows = [
        row
        for row in read_rows(data_dir, "subscriber_history")
        if row.phone_number != PLACEHOLDER_TOKEN
    ]
    by_phone = group_rows(rows, lambda row: row.phone_number)
    by_id = group_rows(rows, lambda row: row.idcard)
    expected = []
    for start_phone in by_phone:
        phones, ids, frontier = {start_phone}, set(), {start_phone}
        while frontier:
            ids |= {row.idcard for phone in frontier for row in by_phone[phone]} - {
                None
            }
            frontier = {
                row.phone_number for idcard in ids for row in by_id[idcard]
            } - phones
            phones |= frontier
        expected.append((start_phone, min(phones), len(phones), len(ids)))
    assert_rows(matching.identity_clusters(spark, data_dir), expected)


def test_id_consistency(spark, data_dir):
    checks = []
    for row in read_rows(data_dir, "subscriber_history"):
        digits = reveal(row.idcard) or ""
        if rules.fits(r"\d{12}", digits) and (
            issuers := rules.get_lookup_rules(data_dir).listed("id12", digits)
        ):
            year = int(digits[4:6]) + (1900 if digits[3] in "01" else 2000)
            province = issuers[0].province
            province_mismatch = (
                None not in (province, row.province) and province != row.province
            )
            checks.append(
                (
                    row.carrier,
                    province,
                    bool(row.dob) and row.dob.year != year,
                    province_mismatch,
                )
            )
    groups = group_rows(checks, lambda check: check[:2])
    expected = [
        (*key, len(rows), sum(row[2] for row in rows), sum(row[3] for row in rows))
        for key, rows in groups.items()
    ]
    assert_rows(matching.id_consistency(spark, data_dir), expected)


def test_enrich_batched(spark, data_dir):
    def parse_birth_year(text):
        if not text:
            return None, "skipped"
        attempts = {"direct": text, "repaired": rules.strip(rules.scrub(text)) or ""}
        return next(
            (
                (int(year), method)
                for method, year in attempts.items()
                if rules.fits(r"\d{4}", year)
            ),
            (-1, "default"),
        )

    expected = [
        (row.record_id, *parse_birth_year(row.birth_year))
        for row in read_rows(data_dir, "person_records")
    ]
    assert_rows(matching.enrich_batched(spark, data_dir), expected)
