"""DuckDB statements of the queries in :mod:`feedworks.plans.standardization`, and the fragments they are made of."""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"
_CASED_LETTER_CLASSES = r"\p{Lu}\p{Ll}\p{Lt}"


def trimmed(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def scrub_text_sql(expr: str) -> str:
    """Return SQL that trims ``expr`` and replaces empty or placeholder values with null."""
    placeholder_pattern = r"(?i)^(null|nan|none|n/a|#n/a|#ref!|<na>|\(null\)|\.|,)$"
    return f"nullif(regexp_replace({trimmed(expr)}, '{placeholder_pattern}', ''), '')"


def stripped(expr: str) -> str:
    """Return SQL that strips punctuation and a decimal suffix such as ``.0`` from ``expr``."""
    without_suffix = f"regexp_replace(replace({expr}, '  ', ' '), '[.,]00?$', '')"
    return trimmed(f"regexp_replace({without_suffix}, '[[:punct:]]', '', 'g')")


def strip_accents_sql(expr: str) -> str:
    """Return SQL that strips accents from ``expr``."""
    return f"translate(strip_accents({expr}), 'đĐ', 'dD')"


def name_key(expr: str) -> str:
    """Return SQL that normalizes a name into a join key."""
    return f"lower(replace({strip_accents_sql(scrub_text_sql(expr))}, ' ', ''))"


def _title_case_sql(expr: str) -> str:
    tokens = f"regexp_extract_all({expr}, '[{_CASED_LETTER_CLASSES}]+|[^{_CASED_LETTER_CLASSES}]+')"
    capitalized = f"[upper(run[1]) || lower(run[2:]) for run in {tokens}]"
    return (
        f"list_aggregate(list_append({capitalized}, left({expr}, 0)), 'string_agg', '')"
    )


def _parse_date_sql(expr: str, pattern: str, date_format: str) -> str:
    parsed = f"try_strptime({expr}, '{date_format}')"
    is_valid = f"regexp_full_match({expr}, '{pattern}') and year({parsed}) between 1678 and 2261"
    return f"case when {is_valid} then {parsed}::date end"


def _clean_identifier_sql(expr: str) -> str:
    return f"replace({stripped(scrub_text_sql(expr))}, ' ', '')"


_KEY_COLUMNS = ("phone", "id_no", "insurance_no")
_TEXT_COLUMNS = (
    *_KEY_COLUMNS,
    "fullname",
    "gender",
    "birth_date",
    "birth_year",
    "address",
    "pay_type",
)

SCRUB_NULLS = f"select record_id, {', '.join(f'{scrub_text_sql(name)} as {name}' for name in _TEXT_COLUMNS)} from person_records"

STRIP_PUNCTUATION = f"""
select record_id, {", ".join(f"{stripped(name)} as {name}" for name in _KEY_COLUMNS)} from ({SCRUB_NULLS})
"""

TITLE_CASE = f"""
select row_id, {_title_case_sql("a")} as fullname, {_title_case_sql("b")} as address, {_title_case_sql("c")} as idcard_address
from (select row_id, {scrub_text_sql("name")} as a, {scrub_text_sql("address")} as b, {scrub_text_sql("noi_cap")} as c
      from subscriber_dump)
"""

NORMALIZE_LABELS = f"""
select row_id, {_title_case_sql("a")} as nationality, lower(b) as sim_type, upper(c) as package_type,
       if(d = 'VT', 'VENDOR_FTP_FILE', d) as source
from (
    select row_id, {stripped(strip_accents_sql(scrub_text_sql("quoc_tich")))} as a,
           {stripped(strip_accents_sql(scrub_text_sql("cong_nghe_tb")))} as b,
           {stripped(strip_accents_sql(scrub_text_sql("ma_goi_cuoc")))} as c, {scrub_text_sql("source")} as d
    from subscriber_dump
)
"""

NAME_MATCH_KEYS = (
    f"select record_id, {name_key('fullname')} as name_key from person_records"
)

PARSE_DAY_FIRST_DATES = rf"""
select record_id,
       coalesce({_parse_date_sql("day", r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y")}, {_parse_date_sql("day", r"\d\d?-\d\d?-\d{4}", "%d-%m-%Y")},
                {_parse_date_sql("day", r"\d\d?\.\d\d?\.\d{4}", "%d.%m.%Y")},
                    {_parse_date_sql("day", r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d")}) as dob,
       day is not null and dob is null as unreadable
from (select record_id, regexp_replace(birth_date, ' ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?$', '') as day
      from ({SCRUB_NULLS}))
"""

PARSE_COMPACT_DATES = rf"""
select row_id, {_parse_date_sql("a", r"\d{8}", "%Y%m%d")} as dob, {_parse_date_sql("b", r"\d{8}", "%Y%m%d")} as idcard_issuedate,
       {_parse_date_sql("c", r"\d{8}", "%Y%m%d")} as active_date, {_parse_date_sql("d", r"\d{6}", "%Y%m")} as update_date,
       case when regexp_matches(m, '^\d{{6}}') then m
            else strftime(coalesce({_parse_date_sql("m", r"\d{4}-\d\d?", "%Y-%m")}, {_parse_date_sql("m", r"\d{4}/\d\d?", "%Y/%m")},
                                   {_parse_date_sql("day", r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d")},
                                   {_parse_date_sql("day", r"\d{4}/\d\d?/\d\d?", "%Y/%m/%d")}), '%Y%m')
       end as import_month
from (
    select row_id, {scrub_text_sql("birth_date")} as a, {scrub_text_sql("ngay_cap")} as b, {scrub_text_sql("active_date")} as c,
           {scrub_text_sql("update_date")} as d, {scrub_text_sql("import_month")} as m,
           regexp_replace(m, ' ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$', '') as day
    from subscriber_dump
)
"""

NORMALIZE_PERSON_CODES = rf"""
select record_id,
       case when regexp_matches(p, 'pre|truoc|tt') then 'prepaid'
           when regexp_matches(p, 'post|sau|ts') then 'postpaid' end
           as pay_type,
       case when g in ('m', 'male', 'nam') then 'M' when g in ('f', 'female', 'nu') then 'F' end as gender,
       case when regexp_full_match(y, '\d{{4}}') and y between '1931' and '2029' then y end as birthyear
from (
    select record_id, lower({strip_accents_sql("pay_type")}) as p, lower({strip_accents_sql("gender")}) as g,
           {stripped("birth_year")} as y
    from ({SCRUB_NULLS})
)
"""

STANDARDIZE_INSURANCE = rf"""
select record_id, coalesce(valid, typed) as insurance, valid as strict_insurance
from (
    select record_id, {scrub_text_sql("insurance_no")} as typed, {_clean_identifier_sql("insurance_no")} as bare,
           ltrim(regexp_extract(bare, '^\d*'), '0') as digits,
           case when regexp_full_match(bare, '\d+|\d{{7,}}[A-Za-z]{{1,3}}') and length(digits) <= 10
                then lpad(digits, 10, '0') || upper(regexp_extract(bare, '[A-Za-z]+')) end as valid
    from person_records
)
"""

STANDARDIZE_IDS = rf"""
with typed as (
    select record_id, {_clean_identifier_sql("id_no")} as bare,
           least(length(regexp_extract(bare, '^0*')), greatest(len(regexp_extract_all(bare, '\d')) - 12, 0)) as surplus,
           bare[surplus + 1:] as id
    from person_records
), repaired as (
    select *, case when regexp_full_match(id, '\d{{8}}') then lpad(id, 9, '0')
                   when regexp_full_match(id, '\d{{10,11}}') then lpad(id, 12, '0')
                   when regexp_full_match(id, '\d{{9}}[A-Za-z]{{3}}') then id[:9] else id end as whole
    from typed
), judged as (
    select *, exists (from number_prefixes where kind = 'id9' and starts_with(whole, prefix)) as valid_9,
           exists (from number_prefixes where kind = 'id12' and starts_with(whole, prefix))
               and not (whole[4] > '1' and whole[5:6] > '25') as valid_12
    from repaired
)
select record_id,
       case when regexp_full_match(id, '\d{{9}}') and valid_9 then 1
            when regexp_full_match(id, '\d{{9}}[A-Za-z]{{3}}') and valid_9 then 2
            when regexp_full_match(id, '\d{{12}}') and valid_12 then 3
            when regexp_full_match(id, '[A-Za-z]\d{{7}}') then 4
            when regexp_full_match(id, '[A-Za-z\d]{{8,9}}') and not regexp_full_match(id, '\d+|[A-Za-z]+') then 5
            when regexp_full_match(id, '\d{{8}}') and valid_9 then 6
            when regexp_full_match(id, '\d{{10,11}}') and valid_12 then 7
            else 8 end as id_code,
       if(id_code = 8, null, upper(whole)) as idcard,
       ['CMND_9', 'CMND_9', 'CCCD_12', 'PASSPORT_VN', 'PASSPORT_NN', 'CMND_9', 'CCCD_12',
           'unknown'][id_code] as idcard_type
from judged
"""
