"""Rows brought to the shape of a declared table and checked against it, one by one."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.functions.dates import is_valid_month
from feedworks.functions.numbers import parse_amount, parse_count
from feedworks.schemas import LONGEST_VALUE, TableSpec

VERDICT_COLUMNS = ("reason", "column_name", "actual_length", "max_length")

_NUMBER_PARSERS = {"bigint": parse_count, "double": parse_amount}


def conform(
    rows: DataFrame,
    spec: TableSpec,
    keep: Sequence[str] = (),
    refusal: str | None = None,
) -> DataFrame:
    """Give ``rows`` the columns of ``spec``, after those in ``keep``, and a :data:`VERDICT` on each row.

    Absent columns are null, unknown ones are dropped, and text is parsed for numeric columns. ``reason`` is null
    for a row that may be stored. Otherwise it is the first of: the value of the column named by ``refusal``;
    ``missing_phone`` or ``missing_value``; ``bad_month``; ``bad_number``; ``too_long``.
    """
    given = dict(rows.dtypes)
    values = {
        f.name: f"try_cast({f.name if f.name in given else 'null'} as {f.data_type})"
        for f in spec.fields
    }
    parsed = [
        f
        for f in spec.fields
        if f.data_type in _NUMBER_PARSERS and given.get(f.name) == "string"
    ]
    arrays = {}
    for data_type, parser in _NUMBER_PARSERS.items():
        # One loop over the columns of a type, and not a parser for each, keeps the generated code small.
        if names := [f.name for f in parsed if f.data_type == data_type]:
            arrays[f"_{data_type}s"] = F.transform(F.array(*names), parser)
            values |= {
                name: f"_{data_type}s[{place}]" for place, name in enumerate(names)
            }

    # A column that is known to fit is not checked, and so not computed at all for a reader who has no use for it.
    longest = {
        column.name: column.metadata.get(LONGEST_VALUE, math.inf)
        for column in rows.schema
    }
    fitting = [
        f.name
        for f in spec.fields
        if not f.in_bytes and longest.get(f.name, math.inf) <= (f.max_length or 0)
    ]

    typed = rows.withColumns(arrays).selectExpr(
        *keep,
        f"string({refusal or 'null'}) as _refusal",
        *(f"{f.name} is not null as _has_{f.name}" for f in parsed),
        *(f"{value} as {name}" for name, value in values.items()),
    )
    return (
        typed.withColumn(
            "_dated",
            is_valid_month(spec.month_column) if spec.month_column else F.lit(True),
        )
        .transform(
            _with_verdict,
            list(_build_rejection_rules(spec, [f.name for f in parsed], fitting)),
        )
        .selectExpr(*keep, *spec.columns, *VERDICT_COLUMNS)
    )


class _RejectionRule(NamedTuple):
    """When a row is rejected and what its verdict then says, all as SQL expressions."""

    condition: str
    reason: str
    column_name: str = "null"
    actual_length: str = "null"
    max_length: str = "null"


def _build_rejection_rules(
    spec: TableSpec, parsed: Sequence[str], fitting: Sequence[str]
) -> Iterator[_RejectionRule]:
    """In order of precedence."""
    yield _RejectionRule("_refusal is not null", "null")
    for name in (field.name for field in spec.fields if field.required):
        if name == "phone_number":
            yield _RejectionRule(f"{name} is null", "'missing_phone'")
        else:
            yield _RejectionRule(f"{name} is null", "'missing_value'", f"'{name}'")
    yield _RejectionRule("not _dated", "'bad_month'")
    for name in parsed:
        yield _RejectionRule(
            f"_has_{name} and {name} is null", "'bad_number'", f"'{name}'"
        )
    for field in (
        field for field in spec.fields if field.max_length and field.name not in fitting
    ):
        name, limit = field.name, str(field.max_length)
        length = f"octet_length({name})" if field.in_bytes else f"length({name})"
        yield _RejectionRule(
            f"{length} > {limit}", "'too_long'", f"'{name}'", length, limit
        )


def _with_verdict(rows: DataFrame, objections: Sequence[_RejectionRule]) -> DataFrame:
    """Find the number of each row's first objection, and look the verdict up by it."""

    def looked_up(part: str) -> str:
        return f"array({', '.join(getattr(objection, part) for objection in objections)})[_objection]"

    first = " ".join(
        f"when {objection.condition} then {number}"
        for number, objection in enumerate(objections)
    )
    return rows.selectExpr("*", f"case {first} end as _objection").selectExpr(
        "*",
        f"coalesce(_refusal, {looked_up('reason')}) as reason",
        f"string({looked_up('column_name')}) as column_name",
        f"nvl2(_objection, int({looked_up('actual_length')}), null) as actual_length",
        f"int({looked_up('max_length')}) as max_length",
    )
