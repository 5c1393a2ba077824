"""Row-by-row reference implementations of the five feed loads."""

import math
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from functools import cache

from feedworks.schemas import BILLS, SUBSCRIBERS
from tests.support import plain_rules as rules
from tests.support.aes import reveal, token
from tests.support.tables import read_rows

EXPECTED_FIELDS = {
    "info_alpha": "thuebao socmnd hoten ngaysinh diachi loaitb ngaykichhoat ngaythaydoi email",
    "info_gamma": """msisdn so_cmt ten ngay_sinh gioi_tinh ngay_cap_cmt dia_chi tinh loai_tb ngay_kich_hoat goi_su_dung
        thoi_gian_active_goi dong_may loai_may nha_san_xuat tkc data_usg_mb noidk_tinh quan_huyen phuong_xa""",
    "bill_beta": """so_dien_thoai quan_huyen tinh_thanh_pho so_giay_goi so_tin_nhan tien_cuoc_goi tien_cuoc_tin_nhan
        tien_vas tien_cam_ket_va_vas tong_tieu_dung tong_cuoc_goc dong_may nam_sinh ngay_sinh gioi_tinh
        ngay_kich_hoat""",
    "bill_gamma": """so_thue_bao isdn loai_tb ngay_sinh gioi_tinh dia_chi ngay_kich_hoat ngay_active ll_thoai ll_sms
        ll_data tkc_thoai tot_voice tkc_sms tot_sms tkc_data tot_data tkc_vas tot_vas tkc tot_tkc so_du_tkc dong_may
        loai_may goi goi_data""",
}


def record(**values):
    """Return a row dict in which missing columns default to None."""
    return defaultdict(lambda: None, values)


def parse_file_month(file):
    year, folder, file_name = ["", "", *file.path.lower().split("/")][-3:]
    month_match = re.search(r"t([0-9]{1,2})", file_name)
    if file.feed.startswith("info"):
        month = "202107" if file.feed == "info_alpha" else file.import_month
    else:
        in_feed_folder = (
            folder == "beta" if file.feed == "bill_beta" else "gam" in folder
        )
        month = (
            in_feed_folder
            and month_match
            and len(year) == 4
            and year + month_match[1].zfill(2)
        )
    return month if rules.is_month(month) else None


def build_subscriber_row(lists, phone, id_no, name, address, pay_type):
    phone_number, (_, idcard, idcard_type) = lists.phone(phone)[0], lists.identity(
        id_no
    )
    return {
        "phone_number": token(phone_number),
        "sub_type": lists.phone(phone_number)[2],
        "idcard": token(idcard),
        "idcard_type": idcard_type,
        "fullname": rules.title(name),
        "address": rules.title(address),
        "province": lists.province(address),
        "pay_type": rules.pay_type(pay_type),
    }


def info_alpha(lists, given, file):
    return build_subscriber_row(
        lists,
        *(given[name] for name in ("thuebao", "socmnd", "hoten", "diachi", "loaitb")),
    ) | {
        "dob": rules.day_first(given["ngaysinh"]),
        "active_date": rules.day_first(given["ngaykichhoat"]),
        "update_date": rules.day_first(given["ngaythaydoi"]),
        "email": given["email"],
    }


def info_gamma(lists, given, file):
    return build_subscriber_row(
        lists,
        *(given[name] for name in ("msisdn", "so_cmt", "ten", "dia_chi", "loai_tb")),
    ) | {
        "province": lists.province(given["tinh"] or given["dia_chi"]),
        "phone_brand": rules.title(given["dong_may"] or given["nha_san_xuat"]),
        "phone_type": given["loai_may"],
        "gender": rules.gender(given["gioi_tinh"]),
        "package_type": rules.upper(given["goi_su_dung"]),
        "dob": rules.formed_date(rules.strip(given["ngay_sinh"])),
        "idcard_issuedate": rules.formed_date(rules.strip(given["ngay_cap_cmt"])),
        "active_date": rules.formed_date(rules.strip(given["ngay_kich_hoat"])),
        "update_date": rules.parse_month_start(given["thoi_gian_active_goi"]),
    }


def info_beta(lists, given):
    def clean_label(name):
        return rules.strip(rules.unaccent(given[name]))

    return build_subscriber_row(
        lists,
        *(
            given[name]
            for name in ("msisdn", "id_no", "name", "address", "loai_thue_bao")
        ),
    ) | {
        "idcard_address": rules.title(given["noi_cap"]),
        "nationality": rules.title(clean_label("quoc_tich")),
        "sim_type": rules.lower(clean_label("cong_nghe_tb")),
        "package_type": rules.upper(clean_label("ma_goi_cuoc")),
        "source": "VENDOR_FTP_FILE" if given["source"] == "VT" else given["source"],
        "dob": rules.formed_date(given["birth_date"]),
        "idcard_issuedate": rules.formed_date(given["ngay_cap"]),
        "active_date": rules.formed_date(given["active_date"]),
        "update_date": rules.parse_month_start(given["update_date"]),
        "import_month": rules.month_label(given["import_month"]),
        "carrier": "Beta",
    }


def bill_beta(lists, given, file):
    file_name = file.path.rpartition("/")[2]
    return {
        "phone_number": token(lists.phone(given["so_dien_thoai"])[0]),
        "pay_type": (
            "prepaid"
            if "tt" in file_name
            else "postpaid" if "ts" in file_name else None
        ),
        "district": given["quan_huyen"],
        "province": lists.province(given["tinh_thanh_pho"]),
        "phone_type": rules.title(given["dong_may"]),
        "gender": rules.gender(given["gioi_tinh"]),
        "birthyear": rules.birth_year(given["nam_sinh"]),
        "dob": rules.formed_date(given["ngay_sinh"], r"(\d{4})/(\d\d?)/(\d\d?)"),
        "active_date": rules.formed_date(given["ngay_kich_hoat"]),
        "ll_call": given["so_giay_goi"] or "0",
        "ll_sms": given["so_tin_nhan"] or "0",
        "bill_call": given["tien_cuoc_goi"],
        "bill_sms": given["tien_cuoc_tin_nhan"],
        "bill_vas": given["tien_vas"] or given["tien_cam_ket_va_vas"],
        "bill_total": given["tong_tieu_dung"] or given["tong_cuoc_goc"],
    }


def bill_gamma(lists, given, file):
    return {
        "phone_number": token(lists.phone(given["so_thue_bao"] or given["isdn"])[0]),
        "pay_type": rules.pay_type(given["loai_tb"]),
        "gender": rules.gender(given["gioi_tinh"]),
        "address": rules.title(given["dia_chi"]),
        "province": lists.province(given["dia_chi"]),
        "phone_brand": rules.title(given["dong_may"]),
        "phone_type": rules.title(given["loai_may"]),
        "package_type": given["goi"],
        "data_package_type": given["goi_data"],
        "dob": rules.day_first(given["ngay_sinh"]),
        "active_date": rules.day_first(given["ngay_kich_hoat"] or given["ngay_active"]),
        "ll_call": given["ll_thoai"] or "0",
        "ll_sms": given["ll_sms"] or "0",
        "ll_data": given["ll_data"] or "0",
        "bill_call": given["tkc_thoai"] or given["tot_voice"],
        "bill_sms": given["tkc_sms"] or given["tot_sms"],
        "bill_data": given["tkc_data"] or given["tot_data"],
        "bill_vas": given["tkc_vas"] or given["tot_vas"],
        "bill_total": given["tkc"] or given["tot_tkc"],
        "main_balance": given["so_du_tkc"],
    }


CLEANERS = {
    cleaner.__name__: cleaner
    for cleaner in (info_alpha, info_gamma, bill_beta, bill_gamma)
}


def number(text, data_type):
    if not rules.fits(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text) or math.isinf(
        float(text)
    ):
        return None
    if data_type == "double":
        return float(text)
    rounded = int(Decimal(text).to_integral_value(ROUND_HALF_UP))
    return rounded if -(2**63) <= rounded < 2**63 else None


def validate_row(row, spec, factor):
    """Validate the row and cast its numeric columns, adding ``reason`` and error details if it is rejected."""
    if row["phone_number"] is None:
        return row | {"reason": "missing_phone"}
    if row[spec.month_column] is not None and not rules.is_month(
        row[spec.month_column]
    ):
        return row | {"reason": "bad_month"}
    for field in spec.fields:
        if field.data_type in ("bigint", "double") and row[field.name] is not None:
            row[field.name] = number(row[field.name], field.data_type)
            if row[field.name] is None:
                return row | {"reason": "bad_number", "column_name": field.name}
    for field in spec.fields:
        if field.max_length and len(row[field.name] or "") > field.max_length * factor:
            lengths = {
                "actual_length": len(row[field.name]),
                "max_length": field.max_length * factor,
            }
            return row | {"reason": "too_long", "column_name": field.name, **lengths}
    return row


@cache
def checked_lines(data_dir, factor=1):
    """Parse and validate every non-empty line of the four file feeds, with length limits multiplied by ``factor``."""
    lookups = rules.get_lookup_rules(data_dir)
    results = []
    files_by_id = {
        file.file_id: file
        for file in read_rows(data_dir, "feed_files")
        if file.feed in CLEANERS
    }
    for line in read_rows(data_dir, "feed_lines"):
        if line.file_id not in files_by_id or not line.line:
            continue
        file = files_by_id[line.file_id]
        separator = "," if file.feed == "bill_beta" else "|"
        spec = BILLS if "bill" in file.feed else SUBSCRIBERS
        header, fields, month = (
            file.header.lower().split(separator),
            line.line.split(separator),
            parse_file_month(file),
        )
        expected_columns = set(EXPECTED_FIELDS[file.feed].split())
        row = record(
            file_id=file.file_id,
            row_no=line.row_no,
            feed=file.feed,
            month=month,
            target=spec.name,
        )
        if not (set(header) <= expected_columns or set(header) >= expected_columns):
            row["reason"] = "bad_header"
        elif month is None:
            row["reason"] = "bad_month"
        elif len(fields) > len(header):
            row["reason"] = "extra_fields"
        else:
            source_row = record(
                **{
                    name: rules.scrub(text)
                    for name, text in zip(header, fields)
                    if text != "NA"
                }
            )
            row |= CLEANERS[file.feed](lookups, source_row, file)
            row |= {
                spec.month_column: month,
                "quarter": f"{month[:4]}Q{(int(month[4:]) + 2) // 3}",
            }
            row = validate_row(
                row | {"carrier": file.feed[5:].title(), "source": "VENDOR_FTP_FILE"},
                spec,
                factor,
            )
        results.append(row)
    return results


@cache
def checked_dump(data_dir):
    """Decrypt, clean and validate every row of Beta's source table."""
    lookups = rules.get_lookup_rules(data_dir)
    results = []
    for source_row in read_rows(data_dir, "subscriber_dump"):
        decrypted = source_row._replace(
            row_id=None,
            msisdn=reveal(source_row.msisdn),
            id_no=reveal(source_row.id_no),
        )
        cleaned = info_beta(
            lookups,
            {name: rules.scrub(text) for name, text in decrypted._asdict().items()},
        )
        month = cleaned["import_month"]
        row = record(
            **cleaned,
            row_id=source_row.row_id,
            feed="info_beta",
            month=month,
            target="telco_info",
        )
        results.append(validate_row(row, SUBSCRIBERS, 1))
    return results


def accepted_rows(data_dir, *feeds, factor=1):
    """Return the rows of the given feeds that pass validation."""
    rows = checked_lines(data_dir, factor) + checked_dump(data_dir)
    return [row for row in rows if row["feed"] in feeds and row["reason"] is None]
