"""End-to-end CLI tests for configured jobs and built-in queries."""

import json
import sqlite3
from contextlib import closing
from pathlib import Path

import pytest

from feedworks.__main__ import KEY_ENV_VAR, main
from feedworks.loads.jobs import Configuration
from feedworks.plans.defaults import SAMPLE_KEY
from feedworks.plans.logs_sql import ERROR_TYPES
from tests.support.compare import assert_matches_sql
from tests.support.contacts import EXPECTED_NAMES, column, write_delivery

CONFIG_TEMPLATE = """
[warehouse]
database = "{warehouse.database}"
location = "{warehouse.location}"
lookups = "{folder}"
logs = "{folder}/logs"

[jobs.from_files]
feed = "tests.support.contacts:CONTACTS"
target = "people"
source = {{ folder = "{folder}/landing" }}

[jobs.from_database]
feed = "tests.support.contacts:CONTACTS"
target = "people"
month = "202205"
source = {{ table = "clients", database = {{ path = "{folder}/shop.sqlite" }} }}

[tables.people]
month_column = "month"
columns = {{ phone_number = "varchar(40) not null", fullname = "varchar({limit})", month = "varchar(6)" }}
{indexes}
"""


@pytest.fixture
def load(warehouse, tmp_path, monkeypatch, capsys):
    """Provide a CLI runner that takes a ``fullname`` length limit and returns stdout (the log name, for a load)."""
    monkeypatch.setenv(KEY_ENV_VAR, SAMPLE_KEY)

    def run_cli(*arguments, limit=8, command="load", indexes=""):
        config_path = tmp_path / "feeds.toml"
        config_path.write_text(
            CONFIG_TEMPLATE.format(
                warehouse=warehouse, folder=tmp_path, limit=limit, indexes=indexes
            )
        )
        main([command, str(config_path), *arguments])
        return capsys.readouterr().out.strip()

    return run_cli


def test_fix_log_mode_reloads_failed_rows(load, warehouse, tmp_path):
    write_delivery(tmp_path / "landing", "t1.csv.gz")
    log_name = load("from_files")
    assert column(warehouse, "people", "fullname") == EXPECTED_NAMES
    load("from_files", "--mode", "fix_log", "--log-name", log_name, limit=16)
    assert column(warehouse, "people", "fullname") == [*EXPECTED_NAMES, "Chi Lan Anh"]


def test_database_load_is_idempotent_and_quarantined_rows_can_be_retried(
    load, warehouse, tmp_path
):
    # Synthetic client records.
    clients = [(3, "0911", "NA"), (70, "0912", "chi lan anh"), (900, None, "nobody")]
    with closing(sqlite3.connect(tmp_path / "shop.sqlite")) as connection, connection:
        connection.execute(
            "create table clients (row_id integer, phone text, name text)"
        )
        connection.executemany("insert into clients values (?, ?, ?)", clients)
    load("from_database")
    load("from_database")
    assert column(warehouse, "people", "fullname") == ["Na"]
    assert column(warehouse, "load_ledger", "filedir") == ["table:clients"]
    load("from_database", "--mode", "retry_quarantine", limit=16)
    assert column(warehouse, "people", "row_no") == [3, 70]
    assert column(warehouse, "quarantine", "row_no") == [900]


def test_follow_indexes_delivery_and_withdraw_removes_it(load, warehouse, tmp_path):
    def run_command(command, *arguments):
        return load(
            *arguments,
            command=command,
            indexes='[indexes.people]\nby_phone = ["phone_number"]',
        )

    write_delivery(tmp_path / "landing", "t1.csv")
    run_command("follow", "from_files")
    assert (
        json.loads(run_command("find", "people", "by_phone", "0912"))["fullname"]
        == "Binh"
    )
    run_command("withdraw", "from_files", *column(warehouse, "load_ledger", "filedir"))
    assert run_command("find", "people", "by_phone", "0912") == ""
    assert (
        f"{warehouse.location}/people/quarter=2022Q1"
        in run_command("compact", "from_files").splitlines()
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_job"],
        ["from_files", "--mode", "sideways"],
        ["from_files", "--mode", "fix_log"],
    ],
)
def test_invalid_arguments_exit_before_writing(load, warehouse, arguments):
    with pytest.raises(SystemExit):
        load(*arguments)
    assert warehouse.table_names() == []


def test_query_writes_parquet_output(spark, sample_dir, tmp_path):
    main(["query", "error_types", sample_dir, "--output", f"{tmp_path}/result"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), sample_dir, ERROR_TYPES
    )


def test_encryption_query_requires_key(sample_dir, monkeypatch):
    monkeypatch.delenv(KEY_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match=KEY_ENV_VAR):
        main(["query", "encrypt_columns", sample_dir])


def test_list_prints_queries_with_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert {"subscriber_mix", "histogram", "learn_province"} <= set(descriptions)
    assert all(description.endswith(".") for description in descriptions.values())


def test_example_config_is_valid_and_repr_hides_connection_details():
    config = Configuration.read(
        Path(__file__).parents[1] / "conf" / "feeds.example.toml"
    )
    assert config.jobs["contacts"].feed.target.name == "contacts"
    assert "jdbc" not in repr(config)
