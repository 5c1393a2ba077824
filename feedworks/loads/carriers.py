"""Definitions and cleaning rules for the five feeds from carriers Alpha, Beta and Gamma."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions import codes, dates
from feedworks.functions.provinces import match_province
from feedworks.functions.text import (
    map_lookup,
    plain_label,
    strip_punctuation,
    title_case,
)
from feedworks.loads.feed import (
    Feed,
    configured_month,
    fixed_month,
    month_in_path,
    pay_type_in_path,
)
from feedworks.operators.identity import with_id_number
from feedworks.operators.phones import classify_line_type, with_phone
from feedworks.schemas import BILLS, SUBSCRIBERS
from feedworks.sources.lookups import Lookups


def standardize_labels(rows: DataFrame) -> DataFrame:
    """Standardise the spelling of the scrubbed ``nationality``, ``sim_type``, ``package_type`` and ``source``."""
    plain_labels = F.transform(
        F.array("nationality", "sim_type", "package_type"), plain_label
    )
    label_columns = {
        "nationality": title_case(F.get("_plain", 0)),
        "sim_type": F.lower(F.get("_plain", 1)),
        "package_type": F.upper(F.get("_plain", 2)),
        "source": codes.normalize_source_channel("source"),
    }
    return (
        rows.withColumn("_plain", plain_labels)
        .withColumns(label_columns)
        .drop("_plain")
    )


def _apply_to_columns(
    transform: Callable[[str], Column], *columns: str
) -> dict[str, Column]:
    return {name: transform(name) for name in columns}


def _zero_if_missing(name: str) -> Column:
    return F.coalesce(name, F.lit("0"))


def _standardize_subscriber_keys(rows: DataFrame, lookups: Lookups) -> DataFrame:
    return (
        rows.transform(
            with_phone, "phone_number", lookups.prefixes, number="phone_number"
        )
        .transform(
            with_id_number,
            "idcard",
            lookups.prefixes,
            number="idcard",
            document_type="idcard_type",
        )
        .withColumn("sub_type", classify_line_type("phone_number", lookups.prefixes))
    )


def _clean_alpha_subscribers(rows: DataFrame, lookups: Lookups) -> DataFrame:
    return _standardize_subscriber_keys(rows, lookups).withColumns(
        {
            **_apply_to_columns(title_case, "fullname", "address"),
            **_apply_to_columns(
                dates.day_first_date, "dob", "active_date", "update_date"
            ),
            "province": match_province("address", lookups.provinces),
            "pay_type": codes.pay_type("pay_type"),
        }
    )


def _clean_beta_subscribers(rows: DataFrame, lookups: Lookups) -> DataFrame:
    return standardize_labels(_standardize_subscriber_keys(rows, lookups)).withColumns(
        {
            **_apply_to_columns(title_case, "fullname", "address", "idcard_address"),
            **_apply_to_columns(
                dates.compact_date, "dob", "idcard_issuedate", "active_date"
            ),
            "update_date": dates.compact_month("update_date"),
            "import_month": dates.month_label("import_month"),
            "province": match_province("address", lookups.provinces),
            "pay_type": codes.pay_type("pay_type"),
        }
    )


def _clean_gamma_subscribers(rows: DataFrame, lookups: Lookups) -> DataFrame:
    return _standardize_subscriber_keys(rows, lookups).withColumns(
        {
            **_apply_to_columns(title_case, "fullname", "address", "phone_brand"),
            **_apply_to_columns(
                lambda name: dates.compact_date(strip_punctuation(name)),
                "dob",
                "idcard_issuedate",
                "active_date",
            ),
            "update_date": dates.compact_month("update_date"),
            "province": match_province("province", lookups.provinces),
            "gender": codes.gender("gender"),
            "pay_type": codes.pay_type("pay_type"),
            "package_type": F.upper("package_type"),
        }
    )


def _clean_beta_bills(rows: DataFrame, lookups: Lookups) -> DataFrame:
    return with_phone(
        rows, "phone_number", lookups.prefixes, number="phone_number"
    ).withColumns(
        {
            **_apply_to_columns(_zero_if_missing, "ll_call", "ll_sms"),
            "province": match_province("province", lookups.provinces),
            "phone_type": title_case("phone_type"),
            "gender": codes.gender("gender"),
            "birthyear": codes.birth_year("birthyear"),
            "dob": dates.parse_year_first_date("dob"),
            "active_date": dates.compact_date("active_date"),
        }
    )


def _clean_gamma_bills(rows: DataFrame, lookups: Lookups) -> DataFrame:
    return with_phone(
        rows, "phone_number", lookups.prefixes, number="phone_number"
    ).withColumns(
        {
            **_apply_to_columns(_zero_if_missing, "ll_call", "ll_sms", "ll_data"),
            **_apply_to_columns(title_case, "address", "phone_brand", "phone_type"),
            **_apply_to_columns(dates.day_first_date, "dob", "active_date"),
            "province": match_province("address", lookups.provinces),
            "gender": codes.gender("gender"),
            "pay_type": codes.pay_type("pay_type"),
        }
    )


INFO_ALPHA = Feed(
    name="info_alpha",
    target=SUBSCRIBERS,
    fields={
        "phone_number": "thuebao",
        "idcard": "socmnd",
        "fullname": "hoten",
        "dob": "ngaysinh",
        "address": "diachi",
        "pay_type": "loaitb",
        "active_date": "ngaykichhoat",
        "update_date": "ngaythaydoi",
        "email": "email",
    },
    clean=_clean_alpha_subscribers,
    constants={"carrier": "Alpha", "source": codes.VENDOR_FILE},
    file_values={"import_month": fixed_month("202107")},
    identifiers=("phone_number", "idcard"),
)

INFO_BETA = Feed(
    name="info_beta",
    target=SUBSCRIBERS,
    fields={
        "phone_number": "msisdn",
        "idcard": "id_no",
        "fullname": "name",
        "dob": "birth_date",
        "nationality": "quoc_tich",
        "idcard_issuedate": "ngay_cap",
        "idcard_address": "noi_cap",
        "address": "address",
        "pay_type": "loai_thue_bao",
        "sim_type": "cong_nghe_tb",
        "package_type": "ma_goi_cuoc",
        "active_date": "active_date",
        "source": "source",
        "update_date": "update_date",
        "import_month": "import_month",
    },
    clean=_clean_beta_subscribers,
    constants={"carrier": "Beta"},
    identifiers=("phone_number", "idcard"),
    separator=",",
    unused_fields=("loai_giay_to_tb",),
    encrypted_fields=("msisdn", "id_no"),
)

INFO_GAMMA = Feed(
    name="info_gamma",
    target=SUBSCRIBERS,
    fields={
        "phone_number": "msisdn",
        "idcard": "so_cmt",
        "fullname": "ten",
        "dob": "ngay_sinh",
        "gender": "gioi_tinh",
        "idcard_issuedate": "ngay_cap_cmt",
        "address": "dia_chi",
        "province": ("tinh", "dia_chi"),
        "pay_type": "loai_tb",
        "active_date": "ngay_kich_hoat",
        "package_type": "goi_su_dung",
        "update_date": "thoi_gian_active_goi",
        "phone_brand": ("dong_may", "nha_san_xuat"),
        "phone_type": "loai_may",
    },
    clean=_clean_gamma_subscribers,
    constants={"carrier": "Gamma", "source": codes.VENDOR_FILE},
    file_values={"import_month": configured_month},
    identifiers=("phone_number", "idcard"),
    unused_fields=("tkc", "data_usg_mb", "noidk_tinh", "quan_huyen", "phuong_xa"),
)

BILL_BETA = Feed(
    name="bill_beta",
    target=BILLS,
    fields={
        "phone_number": "so_dien_thoai",
        "district": "quan_huyen",
        "province": "tinh_thanh_pho",
        "ll_call": "so_giay_goi",
        "ll_sms": "so_tin_nhan",
        "bill_call": "tien_cuoc_goi",
        "bill_sms": "tien_cuoc_tin_nhan",
        "bill_vas": ("tien_vas", "tien_cam_ket_va_vas"),
        "bill_total": ("tong_tieu_dung", "tong_cuoc_goc"),
        "phone_type": "dong_may",
        "birthyear": "nam_sinh",
        "dob": "ngay_sinh",
        "gender": "gioi_tinh",
        "active_date": "ngay_kich_hoat",
    },
    clean=_clean_beta_bills,
    constants={"carrier": "Beta", "source": codes.VENDOR_FILE},
    file_values={"issue_month": month_in_path("beta"), "pay_type": pay_type_in_path},
    separator=",",
)

BILL_GAMMA = Feed(
    name="bill_gamma",
    target=BILLS,
    fields={
        "phone_number": ("so_thue_bao", "isdn"),
        "pay_type": "loai_tb",
        "dob": "ngay_sinh",
        "gender": "gioi_tinh",
        "address": "dia_chi",
        "active_date": ("ngay_kich_hoat", "ngay_active"),
        "ll_call": "ll_thoai",
        "ll_sms": "ll_sms",
        "ll_data": "ll_data",
        "bill_call": ("tkc_thoai", "tot_voice"),
        "bill_sms": ("tkc_sms", "tot_sms"),
        "bill_data": ("tkc_data", "tot_data"),
        "bill_vas": ("tkc_vas", "tot_vas"),
        "bill_total": ("tkc", "tot_tkc"),
        "main_balance": "so_du_tkc",
        "phone_brand": "dong_may",
        "phone_type": "loai_may",
        "package_type": "goi",
        "data_package_type": "goi_data",
    },
    clean=_clean_gamma_bills,
    constants={"carrier": "Gamma", "source": codes.VENDOR_FILE},
    file_values={"issue_month": month_in_path("[^/]*gam[^/]*")},
)

FEEDS = {
    feed.name: feed
    for feed in (INFO_ALPHA, INFO_BETA, INFO_GAMMA, BILL_BETA, BILL_GAMMA)
}

# Beta's subscribers come from a database table; the other four feeds are delivered as files.
FILE_FEEDS = (INFO_ALPHA, INFO_GAMMA, BILL_BETA, BILL_GAMMA)


def get_feed_separator(feed_column: str) -> Column:
    """Return the field separator of the file feed named in ``feed_column``, defaulting to a pipe."""
    return F.coalesce(
        map_lookup(feed_column, {feed.name: feed.separator for feed in FILE_FEEDS}),
        F.lit("|"),
    )
