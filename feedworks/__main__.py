"""CLI to load, stream, roll back or compact a configured job's deliveries, look up rows, and run queries."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Sequence

from pyspark.sql import SparkSession

from feedworks.loads.jobs import (
    MODES,
    Configuration,
    compact_job,
    find_rows,
    follow_job,
    run_job,
    roll_back_deliveries,
)
from feedworks.loads.ledger import RUN_NEW
from feedworks.plans.index import get_builtin_queries
from feedworks.session import build_session

KEY_ENV_VAR = "FEEDWORKS_TOKEN_KEY"
NEW_KEY_ENV_VAR = "FEEDWORKS_NEW_TOKEN_KEY"

# Read keys from environment variables, because command-line arguments are visible to every user on the host.
_KEY_ENV_VARS = {"key": KEY_ENV_VAR, "new_key": NEW_KEY_ENV_VAR}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("feedworks").setLevel(logging.INFO)
    options.run(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="feedworks", epilog=f"The token key is read from ${KEY_ENV_VAR}."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="NAME=VALUE",
        help="override a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True)

    config_parser = argparse.ArgumentParser(add_help=False)
    config_parser.add_argument(
        "config", help="TOML file with the warehouse, tables, indexes and jobs"
    )
    job_parser = argparse.ArgumentParser(add_help=False, parents=[config_parser])
    job_parser.add_argument("job", help="name of a configured job")

    load = subparsers.add_parser(
        "load",
        parents=[job_parser],
        help="run a load job and print the name of its log",
    )
    load.add_argument("--mode", choices=MODES, default=RUN_NEW)
    load.add_argument(
        "--log-name",
        help="in mode fix_log, the log whose failed row ranges are reloaded",
    )
    load.set_defaults(run=_run_load)

    follow = subparsers.add_parser(
        "follow", parents=[job_parser], help="load a job's landing folder as a stream"
    )
    follow.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="run on, and look for new files this often",
    )
    follow.set_defaults(run=_run_follow)

    withdraw = subparsers.add_parser(
        "withdraw",
        parents=[job_parser],
        help="take deliveries back out of the warehouse",
    )
    withdraw.add_argument("paths", nargs="+", help="as they stand in the ledger")
    withdraw.set_defaults(run=_run_withdraw)

    compact = subparsers.add_parser(
        "compact",
        parents=[job_parser],
        help="merge small files and print the superseded folders",
    )
    compact.set_defaults(run=_run_compact)

    find = subparsers.add_parser(
        "find",
        parents=[config_parser],
        help="print the rows that an index finds, as JSON",
    )
    find.add_argument("table")
    find.add_argument("index")
    find.add_argument(
        "values", nargs="+", help="one per column of the index, in standard form"
    )
    find.set_defaults(run=_run_find)

    query = subparsers.add_parser(
        "query", help="run a ready-made query over a folder of Parquet tables"
    )
    query.add_argument("name", choices=get_builtin_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    query.set_defaults(run=_run_query)

    subparsers.add_parser(
        "list", help="say what each ready-made query returns"
    ).set_defaults(run=_run_list)
    return parser


def _run_load(options: argparse.Namespace) -> None:
    config = _load_job_config(options, options.mode, options.log_name)
    key = _read_secret(KEY_ENV_VAR)
    print(
        run_job(
            _create_session(options, options.job),
            config,
            options.job,
            options.mode,
            options.log_name,
            key=key,
        )
    )


def _run_follow(options: argparse.Namespace) -> None:
    config = _load_job_config(options)
    key = _read_secret(KEY_ENV_VAR)
    print(
        follow_job(
            _create_session(options, options.job),
            config,
            options.job,
            options.every,
            key=key,
        )
    )


def _run_withdraw(options: argparse.Namespace) -> None:
    config = _load_job_config(options)
    key = _read_secret(KEY_ENV_VAR)
    print(
        roll_back_deliveries(
            _create_session(options, options.job),
            config,
            options.job,
            options.paths,
            key=key,
        )
    )


def _run_compact(options: argparse.Namespace) -> None:
    config = _load_job_config(options)
    key = _read_secret(KEY_ENV_VAR)
    for folder in compact_job(
        _create_session(options, options.job), config, options.job, key=key
    ):
        print(folder)


def _run_find(options: argparse.Namespace) -> None:
    config = Configuration.read(options.config)
    key = _read_secret(KEY_ENV_VAR)
    matches_df = find_rows(
        _create_session(options, options.index),
        config,
        options.table,
        options.index,
        options.values,
        key=key,
    )
    for (line,) in matches_df.selectExpr("to_json(struct(*))").toLocalIterator():
        print(line)


def _run_query(options: argparse.Namespace) -> None:
    query = get_builtin_queries()[options.name]
    parameters = inspect.signature(query).parameters
    keys = {
        name: _read_secret(env_var)
        for name, env_var in _KEY_ENV_VARS.items()
        if name in parameters
    }
    result_df = query(_create_session(options, options.name), options.data_dir, **keys)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _run_list(_options: argparse.Namespace) -> None:
    descriptions = {
        name: inspect.getdoc(query).splitlines()[0]
        for name, query in get_builtin_queries().items()
    }
    print(
        "\n".join(
            f"{name:30}{description}" for name, description in descriptions.items()
        )
    )


def _load_job_config(
    options: argparse.Namespace, *request_args: str | None
) -> Configuration:
    """Load the config file and validate the job name and ``request_args`` before any Spark session is started."""
    config = Configuration.read(options.config)
    try:
        config.check_request(options.job, *request_args)
    except ValueError as error:
        raise SystemExit(str(error)) from None
    return config


def _create_session(options: argparse.Namespace, app_name_suffix: str) -> SparkSession:
    return build_session(f"feedworks {app_name_suffix}", settings=dict(options.conf))


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _read_secret(env_var: str) -> str:
    if env_var not in os.environ:
        raise SystemExit(f"{env_var} is not set")
    return os.environ[env_var]


if __name__ == "__main__":
    main()
