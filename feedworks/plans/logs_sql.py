"""DuckDB statements of the queries in :mod:`feedworks.plans.logs`."""

LOG_ENTRIES = r"""
select log_name, line_no,
       case when regexp_full_match(f[1], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') and f[1] >= '0001'
            then try_cast(f[1] as timestamp) end as logged_at,
       f[2] as logger, f[3] as module, f[4] as level, array_to_string(f[5:], '|') as detail
from (select *, string_split(line, '|') as f from run_log)
where len(f) >= 5
"""

SCAN_RUN_LOG = f"select * exclude (level) from ({LOG_ENTRIES}) where level = 'ERROR'"

ERROR_TYPES = f"""
select substring(detail, 1, 20) as error_type, count(*) as errors, count(distinct log_name) as logs
from ({SCAN_RUN_LOG}) group by all
"""

EXTRACT_LOAD_ERRORS = rf"""
select log_name, line_no, m.file as file_name, m.a::bigint as row_from, m.b::bigint as row_to,
       replace(m.col, '"', '') as column_name, m.n::bigint as actual_length, m.most::bigint as max_length
from (
    select *, regexp_extract(
        detail,
        '(?s)^>Fail to upload data (.+?) from (\d{{1,18}}) to (\d{{1,18}}) with error: '
            || '.*?value too large for column (.+?) \(actual: (\d{{1,18}}), maximum: (\d{{1,18}})\)',
        ['file', 'a', 'b', 'col', 'n', 'most']) as m
    from ({SCAN_RUN_LOG})
)
where m.file != ''
"""

OVERFLOW_REPORT = f"""
select column_name, max(actual_length) as actual_length, max(max_length) as max_length,
       count(*) as errors, count(distinct file_name) as files
from ({EXTRACT_LOAD_ERRORS}) group by column_name
"""

FAILED_RANGES = f"""
select file_name, row_from, row_to,
       row_number() over (partition by file_name order by row_from, row_to) as range_no, count(*) as reports
from ({EXTRACT_LOAD_ERRORS}) group by file_name, row_from, row_to
"""
