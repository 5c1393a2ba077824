"""Lookup tables used to build the cleaning rules: dialling prefixes, ID prefixes and province spellings."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession

from feedworks.sources.tables import read_table

# A country has only a few hundred prefixes and province spellings, so a table above this limit cannot be a code list.
MAX_CODE_LIST_ROWS = 20_000


@dataclass(frozen=True)
class Prefixes:
    """Phone and identity number prefixes. Each kind is kept in list order, and the first match takes precedence.

    ``old_mobile`` and ``old_area`` map legacy prefixes to current ones, and ``id12`` maps to the issuing province.
    """

    mobile: tuple[str, ...]
    area: tuple[str, ...]
    old_mobile: Mapping[str, str]
    old_area: Mapping[str, str]
    id9: tuple[str, ...]
    id12: Mapping[str, str | None]

    @classmethod
    def from_table(cls, prefixes_df: DataFrame) -> Prefixes:
        """Build the prefixes from a table with columns ``list_no, kind, prefix, replacement, province``."""
        rows_by_kind: dict[str, dict[str, Row]] = defaultdict(dict)
        for row in collect_code_list(prefixes_df, "list_no"):
            rows_by_kind[row.kind].setdefault(row.prefix, row)

        def get_replacements(kind: str) -> dict[str, str]:
            return {
                prefix: prefix if row.replacement is None else row.replacement
                for prefix, row in rows_by_kind[kind].items()
            }

        return cls(
            mobile=tuple(rows_by_kind["mobile"]),
            area=tuple(rows_by_kind["area"]),
            old_mobile=get_replacements("old_mobile"),
            old_area=get_replacements("old_area"),
            id9=tuple(rows_by_kind["id9"]),
            id12={prefix: row.province for prefix, row in rows_by_kind["id12"].items()},
        )


class Lookups:
    """Lookup tables loaded lazily from a folder of Parquet tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    @cached_property
    def prefixes(self) -> Prefixes:
        """The prefixes from the ``number_prefixes`` table."""
        return Prefixes.from_table(
            read_table(self._spark, self._folder, "number_prefixes")
        )

    @cached_property
    def provinces(self) -> dict[str, str]:
        """A mapping of accepted spellings to official names, from the ``province_names`` table."""
        names_df = read_table(self._spark, self._folder, "province_names")
        return {
            row.spelling: row.province
            for row in collect_code_list(names_df, "spelling")
        }


def collect_code_list(lookup_df: DataFrame, order_by: str) -> list[Row]:
    """Collect a small lookup table in sorted order. Raise ``ValueError`` rather than truncate an oversized table."""
    rows = lookup_df.orderBy(order_by).limit(MAX_CODE_LIST_ROWS + 1).collect()
    if len(rows) > MAX_CODE_LIST_ROWS:
        raise ValueError(f"a code list may have at most {MAX_CODE_LIST_ROWS} rows")
    return rows
