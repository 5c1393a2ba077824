"""Helpers for small test corpora with realistic edge cases: nulls, duplicates, very long texts and column name conflicts."""

import hashlib
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from feedworks.frames import create_local_df

# Names that the operators use for temporary columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "key digest row rank total before count place anchor fingerprint piece start _struct_0 _key_0 _found_0 a.b"


def prose(seed, num_words):
    """Generate random words, so that texts with different seeds have almost no overlap."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel
        for consonant in "bdfgklmnprstvz"
        for vowel in ["a", "e", "i", "o", "u", "é", "ou"]
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def make_edge_case_rows(first_id=1000):
    """Return ``doc_id, text`` rows with null, empty, blank, Unicode, very long and duplicate texts, and null or duplicate IDs."""
    texts = [
        None,
        "",
        " \t\n\x0b",
        "7",
        "😀 漢字 İß\x00 é́",
        prose("long", 60_000),
        "x" * 70_000,
        "ab " * 9000,
    ]
    duplicate_row = (first_id + 20, prose("repeated", 80))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (first_id + 20, prose("same id", 80)),
        (None, prose("no id", 80)),
        (None, duplicate_row[1]),
        (None, None),
    ]


def documents(spark, rows):
    """Create a ``doc_id, text`` DataFrame with extra columns that have conflicting names, each set to its own name."""
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES.split()}
    return create_local_df(spark, rows, "doc_id bigint, text string").withColumns(
        extra_columns
    )


def assert_extra_columns_preserved(rows):
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES.split()
    )


def read_sample_rows(folder, table="documents", columns=("doc_id", "text")):
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()
