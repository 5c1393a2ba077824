"""Transform input lines or source table rows into target rows with validation results.

The transformation is a chain of projections with no shuffle or side effects, shared by initial loads, replays and streams.
"""

from __future__ import annotations

import codecs
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.frames import filter_without_pushdown
from feedworks.functions.text import scrub
from feedworks.functions.tokens import Cipher
from feedworks.loads.feed import Feed
from feedworks.loads.layouts import get_table_fields, with_layout
from feedworks.operators.cleaning import encrypt_columns
from feedworks.operators.conformance import conform
from feedworks.sources.delimited import parse_field_value, split_fields
from feedworks.sources.lookups import Lookups

ORIGIN_COLUMNS = ("file_id", "row_no")

_PASSTHROUGH_COLUMNS = (*ORIGIN_COLUMNS, "feed", "path", "file_name")

# Schema of a quarantined row's encrypted payload: the source line (as ``raw`` bytes if it is not valid UTF-8) or
# the cells of a table row, plus any ``fault`` reported by the reader.
_PAYLOAD_SCHEMA = {
    "header": "string",
    "configured_month": "string",
    "line": "string",
    "raw": "binary",
    "cells": "array<string>",
    "fault": "string",
}


@dataclass(frozen=True)
class Checker:
    """Applies a feed's cleaning and validation rules.

    Every public method returns the origin columns, ``feed, path, file_name``, the target columns, the validation
    result and, for rejected rows, a ``payload`` for revalidation. Identifiers are encrypted throughout the output.
    """

    feed: Feed
    lookups: Lookups
    cipher: Cipher

    def check_lines(self, lines_df: DataFrame) -> DataFrame:
        """Validate ``row_no, line`` rows that include their file's :func:`with_layout` columns. Empty lines are dropped."""
        return self._check(lines_df.filter("line != ''"))

    def check_table(
        self, source_df: DataFrame, row_id: str, layout_df: DataFrame
    ) -> DataFrame:
        """Validate table rows, numbered by ``row_id``, using the layout from :func:`get_table_layout`."""
        cells_sql = ", ".join(
            f"string(`{name}`)"
            for name in get_table_fields(source_df, row_id, self.feed)
        )
        layout_columns = {
            f.name: F.lit(value).cast(f.dataType)
            for f, value in zip(layout_df.schema, layout_df.first())
        }
        numbered_df = source_df.selectExpr(
            f"bigint(`{row_id}`) as row_no", f"array({cells_sql}) as cells"
        )
        return self._check(numbered_df.withColumns(layout_columns))

    def check_again(self, rejected_df: DataFrame) -> DataFrame:
        """Revalidate quarantined rows from their payload, without rereading the source."""
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _PAYLOAD_SCHEMA.items()
        )
        decrypted_df = rejected_df.withColumn(
            "delivered", F.from_json(self.cipher.unseal("payload"), schema)
        )
        lines_df = decrypted_df.select(*_PASSTHROUGH_COLUMNS, "delivered.*").withColumn(
            "line", F.expr("coalesce(line, string(raw))")
        )
        return self._check(with_layout(lines_df, self.feed))

    def _check(self, source_df: DataFrame) -> DataFrame:
        feed = self.feed
        return (
            feed.clean(self._working_columns(source_df), self.lookups)
            .withColumns({name: F.lit(value) for name, value in feed.constants.items()})
            .transform(encrypt_columns, feed.identifiers, self.cipher)
            .transform(
                conform,
                feed.target,
                keep=[*_PASSTHROUGH_COLUMNS, "_delivered"],
                refusal="_file_refusal",
            )
            .withColumn(
                "payload",
                F.when(
                    F.isnotnull("reason"), self.cipher.seal(F.to_json("_delivered"))
                ),
            )
            .drop("_delivered")
        )

    def _working_columns(self, source_df: DataFrame) -> DataFrame:
        """Extract the feed's fields by header position, then decrypt, scrub and rename them."""
        feed = self.feed

        def extract_field(position: Column) -> Column:
            field = F.get("fields", position)
            return scrub(F.nvl2("cells", field, parse_field_value(field)))

        field_exprs = {
            name: f"_texts[{index}]" for index, name in enumerate(feed.loaded_fields)
        }
        decrypted_columns = {}
        for index, name in enumerate(feed.loaded_fields):
            if name in feed.encrypted_fields:
                field_exprs[name] = f"_revealed_{index}"
                decrypted_columns[field_exprs[name]] = scrub(
                    self.cipher.reveal(F.expr(f"get(fields, places[{index}])"))
                )
        working_exprs = [
            f"coalesce({', '.join(field_exprs[name] for name in feed.alternatives(column))}) as {column}"
            for column in feed.fields
            if column not in feed.file_values
        ]
        missing_exprs = [
            f"cast(null as {_PAYLOAD_SCHEMA[name]}) as {name}"
            for name in _PAYLOAD_SCHEMA
            if name not in source_df.columns
        ]
        payload_exprs = {
            "line": "try_validate_utf8(line) as line",
            "raw": "if(is_valid_utf8(line), null, binary(line)) as raw",
        }
        reject_reasons_sql = "refusal, fault, nvl2(fields, null, 'bad_encoding'), if(size(fields) > width, 'extra_fields', null)"
        fields = split_fields(
            _decode_line("line", feed.encoding), F.lit(feed.separator)
        )
        return (
            source_df.selectExpr("*", *missing_exprs)
            .withColumn("fields", F.coalesce("cells", fields))
            .withColumns(
                {"_texts": F.transform("places", extract_field), **decrypted_columns}
            )
            .selectExpr(
                *_PASSTHROUGH_COLUMNS,
                *feed.file_values,
                *working_exprs,
                f"coalesce({reject_reasons_sql}) as _file_refusal",
                f"struct({', '.join(payload_exprs.get(name, name) for name in _PAYLOAD_SCHEMA)}) as _delivered",
            )
        )


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, i.e. those with a null ``reason``."""
    return filter_without_pushdown(validated_df, F.isnull("reason"))


def _decode_line(line_column: str, encoding: str) -> Column:
    """Decode a line's bytes to text, returning null if they are invalid in the given encoding."""
    if codecs.lookup(encoding).name == "utf-8":
        return F.try_validate_utf8(line_column)

    def decode(raw: bytes | None) -> str | None:
        try:
            return None if raw is None else raw.decode(encoding)
        except UnicodeDecodeError:
            return None

    # Spark's built-in decode supports few encodings, none of them Vietnamese, and fails the job on one invalid byte.
    @F.arrow_udf("string")
    def decode_batch(lines: pa.Array) -> pa.Array:
        return pa.array(map(decode, lines.to_pylist()), pa.string())

    return decode_batch(F.col(line_column).cast("binary"))
