"""DuckDB statements of the queries in :mod:`feedworks.plans.deliveries`."""

from feedworks.loads.carriers import FILE_FEEDS
from feedworks.plans.logs_sql import FAILED_RANGES
from feedworks.plans.statistics_sql import is_valid_month_sql

_EXPECTED_FIELDS_VALUES = ", ".join(
    f"('{feed.name}', '{feed.separator}', {feed.expected_fields})"
    for feed in FILE_FEEDS
)

VALIDATE_HEADERS = f"""
select file_id, feed, (len(expected) - shared)::int as missing_fields, (len(names) - shared)::int as unknown_fields,
       missing_fields = 0 or unknown_fields = 0 as accepted
from (
    select *, list_distinct(string_split(lower(header), separator)) as names,
           len(list_intersect(names, expected)) as shared
    from feed_files join (values {_EXPECTED_FIELDS_VALUES}) feeds(feed, separator, expected) using (feed)
)
"""

FILE_MONTHS = rf"""
with parts as (
    select *, string_split(path, '/') as part, nullif(regexp_extract(lower(part[-1]), 't(\d\d?)', 1), '') as number
    from feed_files
), labelled as (
    select *, case when feed = 'info_alpha' then '202107'
                   when feed = 'info_gamma' then import_month
                   when (feed = 'bill_beta' and lower(part[-2]) = 'beta'
                       or feed = 'bill_gamma' and part[-2] ilike '%gam%')
                        and regexp_full_match(part[-3], '\d{{4}}') then part[-3] || lpad(number, 2, '0')
              end as label
    from parts
)
select file_id, feed, case when {is_valid_month_sql("label")} then label end as month,
       case when feed in ('bill_beta', 'bill_gamma') then month[:4] || 'Q' || (month[5:]::int + 2) // 3 end as quarter,
       case when feed != 'bill_beta' then null when contains(part[-1], 'tt') then 'prepaid'
            when contains(part[-1], 'ts') then 'postpaid' end as pay_type
from labelled
"""

PENDING_FILES = """
select mode, path, count(*) as files, min(landed_at) as landed_at
from (select *, unnest(['run_new', 'fix_log']) as mode from feed_files)
where mode = 'fix_log' or path not in (select filedir from load_ledger)
group by mode, path
"""

LEDGER_AUDIT = f"""
with failed as (
    select distinct file_id, row_no
    from feed_lines join feed_files using (file_id) join ({FAILED_RANGES}) using (file_name)
    where row_no between row_from and row_to
), listed as (
    select path, count(distinct f.file_id) as files, count(l.row_no) as line_count, count(failed.row_no) as failed_lines
    from feed_files f left join feed_lines l on f.file_id = l.file_id
    left join failed on l.file_id = failed.file_id and l.row_no = failed.row_no
    group by path
), recorded as (
    select filedir as path, count(*) as ledger_rows, max(process_datetime) as last_processed from load_ledger group by 1
)
select path, coalesce(files, 0) as files, coalesce(line_count, 0) as line_count,
       coalesce(ledger_rows, 0) as ledger_rows,
       last_processed, coalesce(failed_lines, 0) as failed_lines,
       case when listed.files is null then 'unlisted' when recorded.ledger_rows is null then 'pending'
            when listed.failed_lines > 0 then 'incomplete' else 'complete' end as state
from listed full join recorded using (path)
"""
