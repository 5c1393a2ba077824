"""A two-column test feed and helpers for writing its input files. All names and numbers are synthetic."""

import bz2
import gzip
import zipfile

from pyspark.sql import functions as F

from feedworks.functions.text import title_case
from feedworks.loads.feed import Feed, month_in_path
from feedworks.schemas import TableSpec
from feedworks.sources.deliveries import LandedFileSource
from feedworks.sources.listing import list_files
from tests.support.compare import assert_rows

CONTACTS = Feed(
    name="contacts",
    target=TableSpec.declare(
        "contacts",
        {
            "phone_number": "varchar(40) not null",
            "fullname": "varchar(8)",
            "month": "varchar(6)",
        },
        month_column="month",
    ),
    fields={"phone_number": "phone", "fullname": "name"},
    clean=lambda df, _lookups: df.withColumn("fullname", title_case("fullname")),
    file_values={"month": month_in_path("shop")},
)

# Two valid lines, a name that fits only if the length limit is doubled, a name too long even then,
# a blank line, a missing phone number, and an extra field.
CONTACT_LINES = (
    "0911|an",
    "0912|binh",
    "0913|chi lan anh",
    "0914|" + "d" * 17,
    "",
    "|nobody",
    "0915|em|surplus",
)
EXPECTED_NAMES = ["An", "Binh"]
EXPECTED_REJECTS = [
    (2, "too_long"),
    (3, "too_long"),
    (5, "missing_phone"),
    (6, "extra_fields"),
]


def make_file_content(lines=CONTACT_LINES, header="phone|name"):
    return "".join(f"{line}\n" for line in (header, *lines)).encode()


def write_delivery(landing_dir, file_name, content=None):
    """Write a file to the ``shop`` directory, compressed according to its extension. A zip holds two copies."""
    content = make_file_content() if content is None else content
    path = landing_dir / "2022" / "shop" / file_name
    path.parent.mkdir(parents=True, exist_ok=True)
    if path.suffix == ".zip":
        with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
            archive.writestr("inner/first.csv", content)
            archive.writestr("second.csv", content)
    else:
        path.write_bytes(
            {".gz": gzip.compress, ".bz2": bz2.compress}.get(path.suffix, bytes)(
                content
            )
        )
    return path


def column(warehouse, table, column_name):
    """Return the sorted values of a warehouse table column."""
    return sorted(row[0] for row in warehouse.read(table).select(column_name).collect())


def make_landed_source(spark, landing_dir):
    return LandedFileSource(
        list_files(spark, str(landing_dir)).withColumn("feed", F.lit(CONTACTS.name))
    )


def assert_loaded(warehouse, files):
    """Assert that the target, quarantine and ledger tables match loading ``files`` copies of :data:`CONTACT_LINES`."""
    assert column(warehouse, "contacts", "fullname") == sorted(EXPECTED_NAMES * files)
    assert_rows(
        warehouse.read("quarantine").select("row_no", "reason"),
        EXPECTED_REJECTS * files,
    )
    ledger_df = warehouse.read("load_ledger").select(
        "status", "rows_loaded", "rows_rejected"
    )
    assert_rows(
        ledger_df, [("loaded", len(EXPECTED_NAMES), len(EXPECTED_REJECTS))] * files
    )


def write_hidden_deliveries(landing_dir):
    """Write files that Spark's built-in listing skips, plus job marker files. Return the expected ledger entries."""
    for file_name in (
        "_t1.csv",
        ".t2.csv.gz",
        "_SUCCESS",
        ".t1.csv.crc",
        "t5.csv._COPYING_",
        "_temporary/t6.csv",
    ):
        write_delivery(landing_dir, file_name)
    write_delivery(landing_dir / "_late", "t3.csv")
    write_delivery(landing_dir, "t4.csv", b"")
    return [
        ("_t1.csv", "loaded", 2),
        (".t2.csv", "loaded", 2),
        ("t3.csv", "loaded", 2),
        ("t4.csv", "refused", 0),
    ]
