"""Table schema definitions: column types, length limits and nullability."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, replace

# Column metadata key for an upper bound on the length of the column's values, in characters.
LONGEST_VALUE = "longest_value"

# Maps the type names accepted in column declarations to Spark SQL types.
_SPARK_TYPES = {
    "varchar": "string",
    "varchar2": "string",
    "string": "string",
    "date": "date",
    "timestamp": "timestamp_ntz",
    "timestamp_ntz": "timestamp_ntz",
    "int": "int",
    "integer": "bigint",
    "bigint": "bigint",
    "float": "double",
    "double": "double",
    "boolean": "boolean",
    "binary": "binary",
}
_FIELD_DECLARATION_PATTERN = re.compile(
    r"(?P<type>\w+)\s*(?:\((?P<limit>\d+)(?: (?P<unit>byte|char))?\))?(?P<required>\s+not\s+null)?"
)


def validate_identifier(name: str) -> str:
    """Return ``name`` in lowercase, or raise ``ValueError`` if it is not safe to use in SQL and file paths."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"not a plain name: {name!r}")
    return name.lower()


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` applies to strings and counts characters, or UTF-8 bytes if ``in_bytes``."""

    name: str
    data_type: str
    max_length: int | None = None
    required: bool = False
    in_bytes: bool = False

    @classmethod
    def parse(cls, name: str, declaration: str) -> Field:
        """Read a declaration such as ``varchar(40) not null`` or ``varchar(120 byte)``."""
        match = _FIELD_DECLARATION_PATTERN.fullmatch(declaration.strip().lower())
        data_type = _SPARK_TYPES.get(match["type"]) if match else None
        if data_type is None or (match["limit"] and data_type != "string"):
            raise ValueError(f"column {name} has an unknown type: {declaration!r}")
        max_length = int(match["limit"]) if match["limit"] else None
        return cls(
            validate_identifier(name),
            data_type,
            max_length,
            bool(match["required"]),
            match["unit"] == "byte",
        )

    @property
    def declaration(self) -> str:
        """The field's declaration string, which round-trips through :meth:`parse`."""
        unit = " byte" if self.in_bytes else ""
        data_type = (
            self.data_type
            if self.max_length is None
            else f"varchar({self.max_length}{unit})"
        )
        return f"{data_type} not null" if self.required else data_type


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and storage layout.

    ``month_column`` is the column that holds each row's month as ``yyyyMM``. ``partition_by`` is the partition
    column. ``bucket_by`` is the column or columns used to hash rows into ``buckets`` buckets and sort each bucket.
    """

    name: str
    fields: tuple[Field, ...]
    month_column: str | None = None
    partition_by: str | None = None
    bucket_by: str | tuple[str, ...] = ()
    buckets: int = 64

    @classmethod
    def declare(cls, name: str, columns: Mapping[str, str], **layout) -> TableSpec:
        """Build a table spec from a mapping of column names to type declarations."""
        fields = tuple(
            Field.parse(column, declaration) for column, declaration in columns.items()
        )
        return cls(validate_identifier(name), fields, **layout)

    @property
    def columns(self) -> list[str]:
        """Column names in schema order."""
        return [field.name for field in self.fields]

    @property
    def bucket_columns(self) -> list[str]:
        """``bucket_by`` as a list of column names."""
        return (
            [self.bucket_by]
            if isinstance(self.bucket_by, str)
            else list(self.bucket_by)
        )

    @property
    def ddl(self) -> str:
        """The Spark schema as a DDL string."""
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)

    def extended(self, columns: Mapping[str, str], **layout) -> TableSpec:
        """Return a copy of the spec with ``columns`` appended and any ``layout`` overrides applied."""
        return replace(
            self, fields=self.fields + self.declare(self.name, columns).fields, **layout
        )

    def widened(self, factor: int) -> TableSpec:
        """Return a copy of the spec with every length limit multiplied by ``factor``."""
        fields = (
            replace(f, max_length=f.max_length * factor) if f.max_length else f
            for f in self.fields
        )
        return replace(self, fields=tuple(fields))


SUBSCRIBERS = TableSpec.declare(
    "telco_info",
    {
        "phone_number": "varchar(40) not null",
        "fullname": "varchar(400)",
        "dob": "date",
        "gender": "varchar(2)",
        "address": "varchar(800)",
        "province": "varchar(50)",
        "nationality": "varchar(80)",
        "idcard": "varchar(50)",
        "idcard_issuedate": "date",
        "idcard_address": "varchar(800)",
        "idcard_type": "varchar(15)",
        "email": "varchar(120)",
        "carrier": "varchar(30)",
        "phone_brand": "varchar(150)",
        "phone_type": "varchar(250)",
        "sub_type": "varchar(30)",
        "pay_type": "varchar(10)",
        "sim_type": "varchar(20)",
        "package_type": "varchar(40)",
        "active_date": "date",
        "update_date": "date",
        "import_month": "varchar(6)",
        "source": "varchar(50)",
    },
    month_column="import_month",
)

BILLS = TableSpec.declare(
    "telco_bill",
    {
        "issue_month": "varchar(6)",
        "phone_number": "varchar(40) not null",
        "carrier": "varchar(30)",
        "pay_type": "varchar(10)",
        "birthyear": "varchar(4)",
        "dob": "date",
        "gender": "varchar(2)",
        "address": "varchar(800)",
        "province": "varchar(100)",
        "district": "varchar(100)",
        "phone_brand": "varchar(150)",
        "phone_type": "varchar(250)",
        "package_type": "varchar(40)",
        "data_package_type": "varchar(40)",
        "active_date": "date",
        "ll_call": "bigint",
        "ll_sms": "bigint",
        "ll_vas": "bigint",
        "ll_data": "bigint",
        "bill_call": "double",
        "bill_sms": "double",
        "bill_vas": "double",
        "bill_data": "double",
        "bill_total": "double",
        "main_balance": "double",
        "source": "varchar(50)",
    },
    month_column="issue_month",
)

# The usage counters and monetary columns of the bills table.
MEASURES = tuple(
    field.name for field in BILLS.fields if field.data_type in ("bigint", "double")
)
