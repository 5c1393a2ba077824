"""Test tokenization against a reference AES implementation and check that the key is not leaked."""

import pytest

from feedworks.functions.tokens import Cipher
from feedworks.loads.maintenance import rotate_key
from feedworks.plans import protection
from feedworks.plans.defaults import PLACEHOLDER_TOKEN, NEXT_SAMPLE_KEY, SAMPLE_KEY
from feedworks.schemas import SUBSCRIBERS
from feedworks.sources.tables import read_table
from tests.support.aes import reveal, token
from tests.support.compare import assert_rows
from tests.support.tables import read_rows


def unreadable(*tokens):
    return sum(value is not None and reveal(value) is None for value in tokens)


def test_reference_cipher_round_trips_placeholder_token():
    assert token("84900000000") == PLACEHOLDER_TOKEN
    assert reveal(PLACEHOLDER_TOKEN) == "84900000000"


def test_encrypt_columns(spark, data_dir):
    rows = read_rows(data_dir, "person_records")
    expected = [
        (row.record_id, token(row.phone), token(row.id_no), token(row.insurance_no))
        for row in rows
    ]
    assert_rows(protection.encrypt_columns(spark, data_dir), expected)


def test_decrypt_columns(spark, data_dir):
    rows = read_rows(data_dir, "subscriber_dump")
    expected = [
        (
            row.row_id,
            reveal(row.msisdn),
            reveal(row.id_no),
            unreadable(row.msisdn, row.id_no),
        )
        for row in rows
    ]
    assert_rows(protection.decrypt_columns(spark, data_dir), expected)


def test_rotate_token_key(spark, data_dir):
    expected = [
        (
            *(
                token(reveal(old_token), NEXT_SAMPLE_KEY)
                for old_token in (row.phone_number, row.idcard)
            ),
            row.carrier,
            row.import_month,
        )
        for row in read_rows(data_dir, "subscriber_history")
        if not unreadable(row.phone_number, row.idcard)
    ]
    assert_rows(protection.rotate_token_key(spark, data_dir), expected)


def test_key_rotation_quarantines_undecryptable_rows_unchanged(
    spark, odd_dir, warehouse, cipher
):
    history_df = read_table(spark, odd_dir, "subscriber_history")
    rotate_key(
        warehouse,
        SUBSCRIBERS,
        history_df,
        ["phone_number", "idcard"],
        cipher,
        Cipher(spark, NEXT_SAMPLE_KEY),
    )
    undecryptable_rows = [
        tuple(row)
        for row in read_rows(odd_dir, "subscriber_history")
        if unreadable(row.phone_number, row.idcard)
    ]
    assert undecryptable_rows
    assert_rows(
        warehouse.read("telco_info_unreadable").select(*SUBSCRIBERS.columns),
        undecryptable_rows,
    )
    assert warehouse.read("telco_info").columns == SUBSCRIBERS.columns


def test_key_does_not_leak_into_plans_or_generated_code(spark, sample_dir, capsys):
    result_df = protection.encrypt_columns(spark, sample_dir)
    result_df.collect()
    for mode in ("extended", "formatted", "codegen"):
        result_df.explain(mode)
    explain_output = capsys.readouterr().out.lower()
    assert "aesencrypt" in explain_output
    assert (
        SAMPLE_KEY not in explain_output
        and SAMPLE_KEY.encode().hex() not in explain_output
    )


def test_rejects_invalid_key_length(spark):
    with pytest.raises(ValueError, match="16, 24 or 32"):
        Cipher(spark, "short")
