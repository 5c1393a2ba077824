"""Feed definitions and the rules that derive file-level values such as the month."""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.codes import POSTPAID, PREPAID
from feedworks.functions.text import regexp_extract_or_null, map_lookup
from feedworks.schemas import TableSpec, validate_identifier
from feedworks.sources.lookups import Lookups

# Builds an expression over a file's ``path``, ``file_name`` and ``configured_month``.
FileRule = Callable[[], Column]


@dataclass(frozen=True)
class Feed:
    """Defines how one type of delivery is transformed into rows of a ``target`` table.

    ``fields`` maps working columns to lower-case source fields; multiple alternatives are coalesced in order.
    ``clean`` receives those columns scrubbed and must preserve all other columns and all rows. The load then adds
    ``constants``, tokenizes ``identifiers`` and conforms the rows to the target schema. ``file_values`` are target
    columns derived per file rather than per row. ``unused_fields`` are expected but not loaded, and
    ``encrypted_fields`` arrive tokenized. ``encoding`` is the file encoding: any ASCII-compatible Python codec.
    """

    name: str
    target: TableSpec
    fields: Mapping[str, str | tuple[str, ...]]
    clean: Callable[[DataFrame, Lookups], DataFrame]
    constants: Mapping[str, str] = field(default_factory=dict)
    file_values: Mapping[str, FileRule] = field(default_factory=dict)
    identifiers: tuple[str, ...] = ("phone_number",)
    separator: str = "|"
    unused_fields: tuple[str, ...] = ()
    encrypted_fields: tuple[str, ...] = ()
    encoding: str = "utf-8"

    def __post_init__(self):
        validate_identifier(self.name)
        if string.printable.encode(self.encoding) != string.printable.encode():
            raise ValueError(f"the encoding {self.encoding} does not extend ASCII")

    def alternatives(self, column: str) -> tuple[str, ...]:
        """Return the source fields mapped to a working column, in priority order."""
        names = self.fields[column]
        return (names,) if isinstance(names, str) else names

    @property
    def loaded_fields(self) -> list[str]:
        """The distinct source fields that are loaded."""
        return list(
            dict.fromkeys(
                name for column in self.fields for name in self.alternatives(column)
            )
        )

    @property
    def expected_fields(self) -> list[str]:
        """The field names that a header is validated against."""
        return [*self.loaded_fields, *self.unused_fields]

    def dated_by(self, rule: FileRule) -> Feed:
        """Return a copy of the feed that derives its month from ``rule``."""
        return replace(
            self, file_values={**self.file_values, self.target.month_column: rule}
        )

    def widened(self, factor: int) -> Feed:
        """Return a copy of the feed with every target length limit multiplied by ``factor``."""
        return replace(self, target=self.target.widened(factor))


def fixed_month(month: str) -> FileRule:
    """Return a rule that assigns the same month to every file."""
    return lambda: F.lit(month)


def month_by_file_name(months: Mapping[str, str]) -> FileRule:
    """Return a rule that looks up each file's month by file name."""
    return lambda: map_lookup("file_name", months)


def configured_month() -> Column:
    """Return the month specified for the file in the listing."""
    return F.col("configured_month")


def month_in_path(folder_pattern: str) -> FileRule:
    """Return a rule that parses the month from a path of the form ``…/<year>/<folder>/<name>``.

    The name contains ``t`` (for "tháng", month) followed by the month number. A file whose lower-cased folder
    does not match ``folder_pattern`` is considered misplaced and gets a null month.
    """

    def extract_month() -> Column:
        path = F.lower("path")
        pattern = rf"(?:\A|/)(\d{{4}})/(?:{folder_pattern})/[^/]*?t(\d\d?)[^/]*\z"
        return F.concat(
            regexp_extract_or_null(path, pattern, 1),
            F.lpad(regexp_extract_or_null(path, pattern, 2), 2, "0"),
        )

    return extract_month


def pay_type_in_path() -> Column:
    """Return prepaid if the delivery name contains ``tt`` ("trả trước"), else postpaid if it contains ``ts`` ("trả sau")."""
    basename = F.substring_index("path", "/", -1)
    return F.when(basename.contains("tt"), PREPAID).when(
        basename.contains("ts"), POSTPAID
    )
