"""The smallest sample dataset, extended with edge-case rows. All people, numbers, tokens and logs are synthetic."""

import random
import unicodedata
from datetime import date, datetime
from itertools import zip_longest
from math import inf, nan

from feedworks.plans.defaults import PLACEHOLDER_TOKEN
from feedworks.sources.tables import TABLE_SCHEMAS
from tests.support.aes import token
from tests.support.tables import read_rows, get_sample_dir, write_data_dir

TEXTS = [
    *[
        "",
        " ",
        "\t\xa0",
        " N/A ",
        "#REF!",
        "(NULL)",
        "NA",
        "0",
        ".",
        "..",
        ",",
        "null null",
        "\u3000x\u2003",
        "a\nb\n",
    ],
    *[
        "---",
        "p.đrin 12a",
        "o'BRIEN-smith",
        "a  b   c",
        "x\uffff y\uffffz",
        "😀ab😀",
        "ПРИВЕТ йод",
        "12345",
        "\u0301",
    ],
    *["１２３４", unicodedata.normalize("NFD", "TRẢ TRƯỚC đặng")],
]
PHONES = [
    *[
        "0912345678",
        "+84 912.345.678",
        "912345678.0",
        "84004912345678",
        "8484912345678",
        "0841234567",
        "01681234567",
    ],
    *[
        "021 3123 4567",
        "0631234567",
        "12345",
        "1234567",
        "111111111",
        "09x",
        "000000000",
        "0084004912345678",
    ],
    *[
        "0760123456",
        "0" * 29 + "912345678",
        "0" * 30 + "912345678",
        "0" * 29 + "12345678",
        "9" * 40,
        "09123\t45678",
    ],
    *["168abcdefg"],
]
IDS = [
    *[
        "012345678",
        "012345678hni",
        "001099012345",
        "0001099012345",
        "b1234567",
        "ab1234567",
        "12345678.0",
    ],
    *[
        "1099012345",
        "001230012345",
        "001225012345",
        "991234567",
        "abcdefgh",
        "0012345678hni",
        "0" * 40,
        "é1234567",
    ],
    *["1234567ab", "000"],
]
DAYS = [
    *[
        "1/2/2020",
        "31/02/2020",
        "29.2.2000 7:05",
        "1-2-2020 24:00",
        "2020-2-1 23:59:59",
        "1/2-2020",
        "1/1/1677",
    ],
    *[
        "1/1/2262",
        "20200229",
        "20210229",
        "16771231",
        "202213",
        "202107",
        "2021-7",
        "2021/07/15 08:00:00",
    ],
    *[
        "2021-07/15",
        "2021-13",
        "2021-07 08:00:00",
        "2021/2/30",
        "20220715",
        "1990.0",
        "1930",
        "2029",
        "2030",
    ],
    *["1/2/2020  7:05", "00/01/2020"],
]
AMOUNTS = [
    "12.5",
    "-12.5",
    "0.49999999999999999",
    "1e3",
    "+.5",
    "5.",
    "1e400",
    "1e19",
    "9007199254740993",
]
AMOUNTS += ["NaN", "inf", "1d", "0x10", "1 000", "", "1e-999999999"]
AMOUNTS += ["9223372036854775807", "-9223372036854775808.5", " 7 "]
BAD_TOKENS = [
    "",
    "0912345678",
    PLACEHOLDER_TOKEN[:-4],
    PLACEHOLDER_TOKEN[:-3] + "h==",
    f" {PLACEHOLDER_TOKEN}",
    token(b"\xff\xfe"),
    "A" * 64,
]

ALPHA_HEADER = (
    "thuebao|socmnd|hoten|ngaysinh|diachi|loaitb|ngaykichhoat|ngaythaydoi|email"
)
FEED_FILES = [
    (
        "info_alpha",
        "/odd/[a]{b}*/_hidden 100%25+.csv",
        "_hidden 100%25+.csv",
        ALPHA_HEADER,
        None,
    ),
    ("info_alpha", "/odd/../no phone.csv", "no phone.csv", "HoTen|email", None),
    ("info_gamma", "/odd/tháng 13.csv.gz", "tháng 13.csv", "msisdn|ten", "202213"),
    (
        "info_gamma",
        "/odd/fallback.zip",
        "fallback.csv",
        "msisdn|tinh|dia_chi|dong_may|nha_san_xuat|ngay_sinh",
        "202201",
    ),
    (
        "bill_beta",
        "2022/beta/TS_t5_tt.csv",
        "t9.csv",
        "so_dien_thoai,so_giay_goi,tong_tieu_dung,tong_cuoc_goc",
        None,
    ),
    ("bill_beta", "/odd/22/Beta/t1.csv", "t1.csv", "so_dien_thoai", None),
    (
        "bill_gamma",
        "/odd/2021/xGAMx/stt012.CSV",
        "T1.csv",
        "isdn|so_thue_bao|ll_data|so_du_tkc",
        None,
    ),
    ("bill_gamma", "/odd/2022/Gamma/t0.csv", "t0.csv", " isdn", None),
    ("bill_delta", "/odd/2022/Delta/t1.csv.bz2", "t1.csv", "a|A|", None),
    ("bill_delta", "/odd/2022/Delta/t1.csv.bz2", "t2.csv", "", None),
]


def sample(table_name):
    return [row._asdict() for row in read_rows(get_sample_dir("sf0.001"), table_name)]


def make_addresses():
    location = sample("gazetteer")[700]
    ward = location["ward"]
    district = location["district"]
    province = location["province"]
    address = f"{ward}, {district}, {province}"
    variants = [
        address,
        address.upper(),
        unicodedata.normalize("NFD", address),
        f"{province}, {district}, {ward}",
        address[:-1],
    ]
    return [
        *variants,
        f"{address}, Việt Nam",
        f"{address}\t.",
        f"{province} a b c d e",
        f"{province},,,,{province}",
        address * 30,
    ]


def make_feed_tables():
    lines_per_file = [
        [
            "|".join(text or "" for text in row)
            for row in zip_longest(PHONES, IDS, TEXTS, DAYS, make_addresses(), TEXTS)
        ]
        + [
            "",
            " ",
            "|" * 9,
            ALPHA_HEADER,
            "NA|NA| NA ",
            '"091|a\\',
            "0912345678||" + "ê" * 401,
            "0912345678||" + "ê" * 801,
        ],
        ["Somebody|a@mail.example"],
        ["0912345678|Somebody"],
        [
            f"0912345678|{province}|{make_addresses()[0]}|null|acme corp|1990/01/02"
            for province in ("", "nowhere", "jtl")
        ],
        [f"0912345678,{amount},1" for amount in AMOUNTS]
        + [f"0900000000,1,{amount},2" for amount in AMOUNTS[:7]],
        ["0912345678"],
        [
            "0912345678",
            "0912345678|0987654321|2.5|-1",
            "|0987654321||x",
            "null||x",
            "row_no\t1",
        ],
        ["0912345678"],
        ["1|NA|", "1|2|3|4"],
        ["x"],
    ]
    files = sample("feed_files")
    rows = sample("feed_lines")
    for file_index, (metadata, lines) in enumerate(zip(FEED_FILES, lines_per_file)):
        file = dict(
            zip(("feed", "path", "file_name", "header", "import_month"), metadata)
        )
        files.append(
            {**file, "file_id": file_index - 3, "landed_at": datetime(2022, 6, 1)}
        )
        sanitized_lines = (line.replace("\n", "\x85") for line in lines)
        rows += [
            {"file_id": file_index - 3, "row_no": index**8, "line": line}
            for index, line in enumerate(sanitized_lines)
        ]
    return {
        "feed_files": files,
        "feed_lines": [*rows, {"file_id": 999, "row_no": 0, "line": "unlisted"}],
    }


def run_log():
    def make_overflow_line(file, start_row, end_row, column='"S"."T"."EMAIL"'):
        error = f"a|b value too large for column {column} (actual: 130, maximum: 99)"
        detail = f"from {start_row} to {end_row} with error: {error}"
        return f"2022-03-27 02:30:00|root|upload|ERROR|>Fail to upload data {file} {detail}"

    file_name = FEED_FILES[0][2]
    lines = [
        make_overflow_line(file_name, *row_range)
        for row_range in (
            (0, 300),
            (1, 1),
            (256, 10**5),
            (10**11, 10**17),
            (9, 3),
            (0, 10**19),
        )
    ]
    lines += [
        make_overflow_line("t9.csv", 0, 10**18 - 1),
        make_overflow_line("a from 1 to 2", 3, 4, "two words"),
        make_overflow_line("t9.csv", 0, 1)[:-3],
    ]
    lines += [
        "",
        "||||",
        "|||ERROR|",
        "a|b|c|ERROR",
        "a|b|c| ERROR|x",
        "a|b|ERROR|INFO|x",
        "2022-02-30 10:00:00|a|b|ERROR|é",
    ]
    lines += [
        "2022-01-01 24:00:00|a|b|ERROR|x",
        "2022-1-1 10:00:00|a|b|CRITICAL|x",
        "2022-03-27 02:59:59|a|b|CRITICAL|x",
    ]
    return sample("run_log") + [
        {"log_name": "odd.log", "line_no": n, "line": line}
        for n, line in enumerate(lines)
    ]


def sample_with_variants(table_name, rng, overrides, copies=1):
    """Return the sample rows plus variants of random rows with one column overridden.

    Each column in ``overrides`` gets a variant for null and for each listed value. IDs are reassigned to stay unique.
    """
    rows = sample(table_name)
    variants = [
        {**rng.choice(rows), column: value}
        for column, values in overrides.items()
        for value in [None, *values]
    ]
    rows += variants * copies
    first_column = next(iter(rows[0]))
    return (
        [{**row, first_column: index**3 - 5} for index, row in enumerate(rows)]
        if first_column.endswith("_id")
        else rows
    )


def subscriber_history(rng):
    months = ["", "202113", "20210", "202101\n", "999912"]
    overrides = {
        "fullname": TEXTS,
        "address": make_addresses(),
        "idcard": BAD_TOKENS,
        "import_month": months,
        "carrier": ["", "c" * 31],
    }
    rows = sample_with_variants(
        "subscriber_history",
        rng,
        {**overrides, "dob": [], "province": [], "pay_type": []},
        copies=2,
    )
    base_row = rows[0]
    rows += [
        {**base_row, "phone_number": bad_token, "idcard": base_row["phone_number"]}
        for bad_token in BAD_TOKENS
    ]
    long_name = "".join(rng.choices("abcdefgh", k=49))
    names = [
        "a",
        "b",
        "ab",
        "bca",
        "Đặng An",
        "dang anh",
        "danganhh",
        "angdan",
        long_name,
        long_name[2:],
        f"x{long_name}y",
    ]
    rows += [
        {**base_row, "fullname": name, "dob": date(1990, 1, 1), "province": "Here"}
        for name in names
    ]
    rows += [
        {
            **base_row,
            "phone_number": token(f"chain {n // 2}"),
            "idcard": token(f"link {(n + 1) // 2}"),
        }
        for n in range(80)
    ]
    return rows + [{**row, "phone_number": PLACEHOLDER_TOKEN} for row in rows[::2]]


def bill_history(rng):
    floats = [nan, inf, -inf, -0.0, 1e12, -5e6]
    overrides = {
        "bill_total": floats,
        "main_balance": floats,
        "bill_vas": floats,
        "ll_call": [-1, 2**40],
        "ll_data": [-7],
    }
    overrides |= {
        "issue_month": ["", "202113", "2021011", "202012", "202201"],
        "carrier": ["", "Delta"],
        "district": ["d" * 101],
    }
    rows = sample_with_variants(
        "bill_history",
        rng,
        {**overrides, "province": [""], "pay_type": ["PREPAID"]},
        copies=2,
    )
    return rows + [{**row, "phone_number": PLACEHOLDER_TOKEN} for row in rows[::2]]


def write_edge_case_folder(output_dir):
    rng = random.Random(7)
    person_overrides = {
        "phone": PHONES + TEXTS,
        "id_no": IDS + TEXTS,
        "insurance_no": IDS + PHONES,
        "address": make_addresses() + TEXTS,
    }
    person_overrides |= {
        "fullname": TEXTS,
        "gender": ["NỮ", " m"],
        "pay_type": TEXTS,
        "birth_date": DAYS,
        "birth_year": DAYS + TEXTS,
    }
    dump_overrides = {
        "msisdn": [*map(token, PHONES + TEXTS), *BAD_TOKENS],
        "id_no": [*map(token, IDS), *BAD_TOKENS],
        "name": TEXTS,
    }
    dump_overrides |= {
        "address": make_addresses(),
        "quoc_tich": TEXTS,
        "ma_goi_cuoc": TEXTS,
        "source": [" VT", "vt", "VT\n."],
    }
    dump_overrides |= dict.fromkeys(["birth_date", "update_date", "import_month"], DAYS)
    prefixes = [
        {**row, "replacement": None} if row["list_no"] % 9 == 0 else row
        for row in sample("number_prefixes")
    ]
    return write_data_dir(
        output_dir,
        **make_feed_tables(),
        run_log=run_log(),
        person_records=sample_with_variants(
            "person_records", rng, {**person_overrides, "captured_at": []}
        ),
        subscriber_dump=sample_with_variants("subscriber_dump", rng, dump_overrides),
        subscriber_history=subscriber_history(rng),
        bill_history=bill_history(rng),
        carrier_directory=sample_with_variants(
            "carrier_directory", rng, {"msisdn": PHONES + TEXTS}, copies=2
        ),
        number_prefixes=[*prefixes, {"list_no": -1, "kind": "area", "prefix": "00"}],
        gazetteer=[
            *sample("gazetteer"),
            *sample("gazetteer")[690:710],
            {**sample("gazetteer")[700], "ward": "-"},
        ],
    )


def write_empty_folder(output_dir):
    empty_tables = set(TABLE_SCHEMAS) - {
        "feed_files",
        "number_prefixes",
        "province_names",
        "gazetteer",
    }
    return write_data_dir(output_dir, **dict.fromkeys(empty_tables, []))
