"""Test address repair and identity resolution against ground truth, using synthetic people and corrupted addresses."""

import math
import random
from collections import Counter
from datetime import date, timedelta

from feedworks.frames import create_local_df
from feedworks.operators import address_repair
from feedworks.operators.address_repair import compute_place_popularity, repair
from feedworks.operators.addresses import Gazetteer
from feedworks.operators.people import (
    resolve_identities,
    build_master_records,
    build_person_observations,
)
from feedworks.plans import matching
from feedworks.plans.defaults import PLACEHOLDER_TOKEN
from feedworks.plans.inputs import read_gazetteer
from feedworks.sources.tables import read_table
from tests.support.aes import token
from tests.support.compare import assert_rows
from tests.support.tables import group_rows, read_rows, write_data_dir, write_data_dir


def inject_typo(name, rng):
    index = rng.choice([index for index, char in enumerate(name) if char != " "])
    return name[:index] + rng.choice(["", "q"]) + name[index + 1 :]


def abbreviated(name):
    return f"{name[0]}. {name.partition(' ')[2]}"


def test_repairs_corrupted_addresses(spark, sample_dir):
    rng = random.Random(4)
    cases = []
    for place in rng.sample(read_rows(sample_dir, "gazetteer"), 100):
        ward, district, province = place.ward, place.district, place.province
        corrupted = {
            "ward typo": f"{inject_typo(ward, rng)}, {district}, {province}",
            "district typo": f"{ward}, {inject_typo(district, rng)}, {province}",
            "province typo": f"{ward}, {district}, {inject_typo(province, rng)}",
            "run together": f"P.{ward.replace(' ', '')} Q.{district.replace(' ', '')} {province}",
            "no province": f"{ward}, {district}",
            "no district": f"{ward}, {province}",
            "province first": f"{province}, {district}, {ward}",
            "two ward typos": f"{inject_typo(inject_typo(ward, rng), rng)}, {district}, {province}",
            "abbreviated": f"{abbreviated(ward)}, {abbreviated(district)}, {province}",
            "district initials": f"{ward}, {''.join(word[0] for word in district.split())}, {province}",
            "cut": f"Xã {ward[:-3]}, Huyện {district[:-2]}, {province} (near the market)",
        }
        no_street_address = f"12 {inject_typo(ward, rng)}, {district}, {province}"
        cases.append(
            (
                "ward after the number",
                no_street_address,
                f"{ward}, {district}, {province}",
            )
        )
        cases += [
            (kind, f"12 Main Road, {text}", f"{ward}, {district}, {province}")
            for kind, text in corrupted.items()
        ]
    df = create_local_df(spark, cases, "kind string, address string, truth string")
    gazetteer = read_gazetteer(spark, sample_dir)
    repaired = repair(df, gazetteer, compute_place_popularity(df, gazetteer)).collect()
    for kind, rows in group_rows(repaired, lambda row: row.kind).items():
        assert sum(row.standard_address == row.truth for row in rows) >= 85, kind
        assert (
            sum(
                row.ward is not None and row.standard_address != row.truth
                for row in rows
            )
            <= 3
        ), kind


def test_street_name_is_not_matched_as_missing_ward(spark, sample_dir):
    rng = random.Random(5)
    places = read_rows(sample_dir, "gazetteer")
    syllables = [word for place in places for word in place.ward.split()]
    addresses = [
        (
            f"{rng.randint(1, 300)} {' '.join(rng.sample(syllables, 2))}, {place.district}, {place.province}",
        )
        for place in rng.sample(places, 200)
    ]
    df = create_local_df(spark, addresses, "address string")
    gazetteer = read_gazetteer(spark, sample_dir)
    assert (
        repair(df, gazetteer, compute_place_popularity(df, gazetteer))
        .filter("ward is not null")
        .count()
        <= 6
    )


def test_repairs_long_and_short_names_and_returns_null_confidence_on_failure(spark):
    wards = ["Phuoc Long", "An Ba", "Khu Kinh Te Moi Song Da"]
    places = [("Lam Son", "Binh Khe", ward) for ward in wards]
    gazetteer = Gazetteer(
        create_local_df(
            spark, [("lam son", "Lam Son")], "spelling string, province string"
        ),
        create_local_df(spark, places, "province string, district string, ward string"),
    )
    expected = [
        ("12 Phuoc Lung, Binh Khe, Lam Son", wards[0], "repaired", 1.0),
        ("P. Long, B. Khe, Lam Son", wards[0], "repaired", 1.0),
        ("An Bo, Binh Khe, Lam Son", wards[1], "repaired", 1.0),
        ("Khu Kinh Te Moi Song Da, Lam Son", wards[2], "repaired", 1.0),
        ("An Bo", None, "unresolved", None),
        ("Somewhere, Binh Khe, Lam Son", None, "partial", None),
    ]
    df = create_local_df(spark, [row[:1] for row in expected], "address string")
    repaired_df = repair(df, gazetteer, compute_place_popularity(df, gazetteer))
    assert_rows(repaired_df.select("address", "ward", "status", "confidence"), expected)


def test_city_prefix_is_not_matched_as_district(spark):
    city = "Thành phố Lam Son"
    gazetteer = Gazetteer(
        create_local_df(
            spark,
            [("lam son", city), ("thanh pho lam son", city)],
            "spelling string, province string",
        ),
        create_local_df(
            spark,
            [(city, "Ha Dunh", "Phuoc Long")],
            "province string, district string, ward string",
        ),
    )
    expected = [
        (f"50 Main Road, {city}", None),
        (f"50 Main Road, Ha Dunk, {city}", "Ha Dunh"),
    ]
    df = create_local_df(spark, [row[:1] for row in expected], "address string")
    assert_rows(
        repair(df, gazetteer, compute_place_popularity(df, gazetteer)).select(
            "address", "district"
        ),
        expected,
    )


def test_phrase_prefix_filter_does_not_change_repair_results(
    spark, sample_dir, monkeypatch
):
    prefiltered_results = Counter(
        matching.repair_typed_addresses(spark, sample_dir).collect()
    )
    monkeypatch.setattr(address_repair, "_plausible", lambda phrases, known: phrases)
    assert prefiltered_results == Counter(
        matching.repair_typed_addresses(spark, sample_dir).collect()
    )


def test_most_typed_addresses_resolve_to_gazetteer_entries(spark, sample_dir):
    places = {
        (place.ward, place.district, place.province)
        for place in read_rows(sample_dir, "gazetteer")
    }
    repaired = matching.repair_typed_addresses(spark, sample_dir).collect()
    assert (
        len({row.record_id for row in repaired})
        == len(repaired)
        == len(read_rows(sample_dir, "typed_addresses"))
    )
    assert sum(
        (row.ward, row.district, row.province) in places for row in repaired
    ) >= 0.75 * len(repaired)


def test_typed_addresses_resolve_to_expected_places(spark, sample_dir, tmp_path):
    rng = random.Random(7)
    places = read_rows(sample_dir, "gazetteer")

    def corrupt(name):
        first, *rest = name.split()
        index = rng.randrange(len(name))
        with_initial = " ".join([f"{first[0]}.", *rest])
        return rng.choice(
            [name[:index] + name[index + 1 :], name.replace(" ", ""), with_initial]
        )

    expected = rng.sample(places, 300)
    addresses = [
        f"{rng.randint(1, 99)} Main Road, {corrupt(p.ward)}, {corrupt(p.district)}, {p.province}"
        for p in expected
    ]
    tables = {
        name: [row._asdict() for row in read_rows(sample_dir, name)]
        for name in ("gazetteer", "province_names")
    }
    rows = [
        {"record_id": record_id, "address": address}
        for record_id, address in enumerate(addresses)
    ]
    repaired = matching.repair_typed_addresses(
        spark, write_data_dir(tmp_path, typed_addresses=rows, **tables)
    ).collect()
    is_correct = [
        (row.province, row.district, row.ward) == expected[row.record_id]
        for row in repaired
        if row.ward
    ]
    assert sum(is_correct) >= 0.95 * len(expected) and is_correct.count(
        False
    ) <= 0.01 * len(expected)


def test_extracted_phrase_size_scales_linearly_with_address_length(spark):
    def measure_phrase_bytes(num_repeats):
        addresses_df = create_local_df(
            spark,
            [(1, "phuoc long, " * num_repeats)],
            "address_id long, address string",
        )
        return address_repair._extract_phrases(addresses_df, 6, 30).toArrow().nbytes

    assert measure_phrase_bytes(2000) < 2.1 * measure_phrase_bytes(1000) < 2_000_000


def test_repair_preserves_all_records_and_exact_matches(spark, data_dir):
    split_by_id = {
        row.record_id: row for row in matching.split_address(spark, data_dir).collect()
    }
    places = {
        (place.ward, place.district, place.province)
        for place in read_rows(data_dir, "gazetteer")
    }
    repaired = matching.repair_addresses(spark, data_dir).collect()
    assert sorted(row.record_id for row in repaired) == sorted(split_by_id)
    for row in repaired:
        assert row.ward is None or (row.ward, row.district, row.province) in places
        assert (row.status == "exact") == (split_by_id[row.record_id].ward is not None)
        assert (row.status == "repaired") == (
            row.standard_address != split_by_id[row.record_id].standard_address
        )


def test_merges_observations_only_with_sufficient_evidence(spark, sample_dir):
    place = read_rows(sample_dir, "gazetteer")[9]
    address = f"{place.ward}, {place.district}, {place.province}"
    dob = date(1980, 5, 6)
    same_person_rows = [
        ("p1", "id1", "Trần An", dob, f"1 Main Road, {address}"),
        ("p1", "id1", "Trần An", dob, place.province),
        ("p2", "id1", "Tran Anh", None, None),
        ("p3", None, "TRAN AN", dob, address.upper()),
        ("p3", None, "tranan", None, None),
    ]
    other_rows = [
        ("p4", "id2", "Trần An", dob, None),
        ("p1", "id3", "Lê Bình", date(1999, 2, 3), address),
        ("p5", None, "Võ Chi", date(1970, 1, 1), address),
        ("p6", None, "Võ Chi", date(1970, 1, 1), address),
        (None, None, None, None, None),
        *(
            (f"q{day}", "dealer", "Khách Lẻ", date(1990, 3, day), None)
            for day in range(1, 7)
        ),
    ]
    schema = (
        "phone_number string, idcard string, fullname string, dob date, address string"
    )
    observations_df = create_local_df(
        spark, same_person_rows + other_rows, schema
    ).selectExpr("*", "1L registrations", "0L collected_records")
    master_df = build_master_records(
        resolve_identities(
            observations_df, read_gazetteer(spark, sample_dir), ["dealer"]
        )
    ).drop("person_key")
    assert_rows(
        master_df.filter("registrations > 1"),
        [("Trần An", dob, "id1", address, 3, 5, 0)],
    )
    assert master_df.count() == 1 + len(other_rows)


def test_mistyped_birth_dates_and_placeholders_do_not_invalidate_identifiers(
    spark, sample_dir
):
    dob = date(1980, 5, 6)
    rows = [
        ("p1", "id1", "Trần An", dob + timedelta(days), None, 1 if days else 100)
        for days in range(9)
    ]
    rows += [
        ("p1", "dealer", "Trần An", dob, None, 500),
        ("filler", "dealer", "Lê Bình", dob, None, 1),
    ]
    schema = "phone_number string, idcard string, fullname string, dob date, address string, registrations long"
    observations_df = create_local_df(spark, rows, schema).selectExpr(
        "*", "0L collected_records"
    )
    placeholders = ["filler", "dealer"]
    master_df = build_master_records(
        resolve_identities(
            observations_df, read_gazetteer(spark, sample_dir), placeholders
        ),
        placeholders,
    )
    actual_df = master_df.select("dob", "idcard", "numbers", "registrations")
    assert_rows(actual_df, [(dob, "id1", 1, 608), (dob, "dealer", 1, 1)])


def generate_registrations(places, num_people):
    """Yield (person ID, registration) pairs with typos, nulls, reassigned phone numbers and dealer placeholders."""
    rng = random.Random(6)
    syllables = sorted({word for place in places for word in place.ward.split()})
    for person_id in range(num_people):
        name = " ".join([rng.choice(syllables[:12]), *rng.sample(syllables, 2)])
        dob = date(1950, 1, 1) + timedelta(rng.randrange(20_000))
        address = ", ".join(reversed(rng.choice(places)))
        phones = [
            f"own {person_id}",
            f"own {person_id}",
            f"reassigned {rng.randrange(num_people // 2)}",
        ]
        for _ in range(rng.randint(1, 5)):
            clean_and_corrupted = {
                "phone_number": (token(rng.choice(phones)), PLACEHOLDER_TOKEN),
                "idcard": (f"id {person_id}", rng.choice([None, "dealer"])),
                "fullname": (name, inject_typo(name, rng)),
                "dob": (
                    dob,
                    rng.choice(
                        [None, dob.replace(month=1, day=1), dob + timedelta(10)]
                    ),
                ),
                "address": (
                    address,
                    rng.choice([None, ", ".join(reversed(rng.choice(places)))]),
                ),
            }
            yield person_id, {
                field: values[rng.random() < 0.15]
                for field, values in clean_and_corrupted.items()
            }


def test_identity_resolution_has_high_pairwise_precision_and_recall(
    spark, sample_dir, lookups, cipher, tmp_path
):
    def count_pairs(cluster_labels):
        return sum(math.comb(size, 2) for size in Counter(cluster_labels).values())

    labeled_rows = list(
        generate_registrations(read_rows(sample_dir, "gazetteer"), 3000)
    )
    input_dir = write_data_dir(
        tmp_path, subscriber_history=[row for _, row in labeled_rows], person_records=[]
    )
    ground_truth = {
        (row["fullname"], row["dob"], row["phone_number"], row["idcard"]): person_id
        for person_id, row in labeled_rows
    }
    tables = (
        read_table(spark, input_dir, name)
        for name in ("subscriber_history", "person_records")
    )
    observations_df = build_person_observations(*tables, lookups.prefixes, cipher)
    # A dealer ID that is not declared as a placeholder falsely merges the few customers with near-identical names.
    for placeholders, min_precision in (
        ([PLACEHOLDER_TOKEN, "dealer"], 0.99),
        ([PLACEHOLDER_TOKEN], 0.98),
    ):
        labels = [
            (
                row.person,
                ground_truth[row.fullname, row.dob, row.phone_number, row.idcard],
            )
            for row in resolve_identities(
                observations_df, read_gazetteer(spark, input_dir), placeholders
            ).collect()
            for _ in range(row.registrations)
        ]
        predicted_ids, true_ids = zip(*labels)
        assert count_pairs(labels) >= min_precision * count_pairs(predicted_ids)
        assert count_pairs(labels) >= 0.9 * count_pairs(true_ids)
    master_records = matching.merge_person_records(spark, input_dir).collect()
    assert sorted(row.registrations for row in master_records) == sorted(
        Counter(predicted_ids).values()
    )


def test_master_record_counts_reconcile_with_source_rows(spark, data_dir):
    master_records = matching.merge_person_records(spark, data_dir).collect()
    assert len({row.person_key for row in master_records}) == len(master_records)
    assert sum(row.registrations for row in master_records) == len(
        read_rows(data_dir, "subscriber_history")
    )
    assert sum(row.collected_records for row in master_records) == len(
        read_rows(data_dir, "person_records")
    )
