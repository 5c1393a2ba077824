"""Cleaning, date parsing and encryption applied to multiple DataFrame columns at once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.text import scrub
from feedworks.functions.tokens import Cipher


def scrub_columns(
    rows: DataFrame,
    columns: Iterable[str] | None = None,
    extra_placeholders: Sequence[str] = (),
) -> DataFrame:
    """Trim ``columns`` (all string columns by default) and replace placeholder values with null."""
    if columns is None:
        columns = [name for name, data_type in rows.dtypes if data_type == "string"]
    return rows.withColumns({name: scrub(name, extra_placeholders) for name in columns})


def parse_dates(
    rows: DataFrame,
    parsers: Mapping[str, Callable[[Column], Column]],
    strict: bool = False,
) -> DataFrame:
    """Scrub and parse each column in ``parsers`` with its parser from :mod:`feedworks.functions.dates`.

    Unparseable values become null, or fail the job if ``strict`` is set. Missing values never raise an error.
    """

    def parse_column(name: str) -> Column:
        text = scrub(name)
        value = parsers[name](text)
        if not strict:
            return value
        parse_error = F.raise_error(
            F.concat(F.lit(f"unreadable date in column {name}: "), text)
        )
        return F.coalesce(value, F.when(text.isNotNull(), parse_error))

    return rows.withColumns({name: parse_column(name) for name in parsers})


def encrypt_columns(
    rows: DataFrame, columns: Iterable[str], cipher: Cipher
) -> DataFrame:
    """Replace the values in ``columns`` with encrypted tokens, preserving nulls."""
    return rows.withColumns({name: cipher.tokenize(name) for name in columns})


def decrypt_columns(
    rows: DataFrame, columns: Sequence[str], cipher: Cipher
) -> DataFrame:
    """Decrypt the tokens in ``columns``. Corrupt tokens become null and are counted in a new ``unreadable`` column."""
    plaintext_cols = {name: f"_plain_{name}" for name in columns}
    failure_flags = [
        (F.isnotnull(name) & F.isnull(plaintext_cols[name])).cast("int")
        for name in columns
    ]
    return (
        rows.withColumns(
            {plaintext_cols[name]: cipher.reveal(name) for name in columns}
        )
        .withColumns(
            {
                "unreadable": sum(failure_flags, F.lit(0)),
                **{name: F.col(plaintext_cols[name]) for name in columns},
            }
        )
        .drop(*plaintext_cols.values())
    )
