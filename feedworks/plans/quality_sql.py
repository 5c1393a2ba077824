"""DuckDB statements of the exact queries in :mod:`feedworks.plans.quality`."""

from feedworks.plans.defaults import PLACEHOLDER_TOKEN
from feedworks.plans.statistics_sql import is_valid_month_sql
from feedworks.schemas import BILLS, SUBSCRIBERS, TableSpec

_COLUMN_COUNTS = " union all ".join(
    f"""select '{name}' as column_name, count(*) as total_row, count(*) - count({name}) as count_nan,
               count({name}) as count_not_nan, count(distinct {name}) as count_unique from subscriber_history"""
    for name in SUBSCRIBERS.columns
)

PROFILE_COLUMNS = f"""
select *, count_not_nan / nullif(total_row, 0) as not_nan_on_total_rate,
       coalesce(count_unique / nullif(count_not_nan, 0), 0) as unique_on_not_nan_rate,
       1 - unique_on_not_nan_rate as duplicated_on_not_nan_rate
from ({_COLUMN_COUNTS})
"""

KEY_CONFLICTS = f"""
select phone_number,
       row_number() over (partition by phone_number order by fullname nulls last, dob nulls last, idcard nulls last)
           as variant_no,
       fullname, dob, idcard, count(*) over (partition by phone_number) as variants
from (select distinct phone_number, fullname, dob, idcard from subscriber_history
      where phone_number != '{PLACEHOLDER_TOKEN}')
qualify variants > 1
"""

_NON_NULL_COUNTS = " union all ".join(
    f"""select carrier, issue_month, '{field.name}' as column_name, count(*) as row_count,
               count({field.name}) filter ({f"not isnan({field.name})" if field.data_type == "double" else "true"})
                   as filled
        from bill_history where carrier is not null and {is_valid_month_sql("issue_month")} group by carrier, issue_month"""
    for field in BILLS.fields
    if field.name not in ("carrier", "issue_month")
)

DELIVERY_COMPLETENESS = f"""
select *, filled / row_count as filled_rate,
       lag(filled / row_count) over (partition by carrier, column_name order by issue_month) as previous_rate
from ({_NON_NULL_COUNTS})
"""


def _violations_sql(table: str, spec: TableSpec) -> str:
    length_checks = " ".join(
        f"when length({f.name}) > {f.max_length} then '{f.name}'"
        for f in spec.fields
        if f.max_length
    )
    return f"""
    select '{spec.name}' as target, carrier,
           case when bad_month then 'bad_month' when overlong is not null then 'too_long' end as reason,
           if(bad_month, null, overlong) as column_name, count(*) as row_count
    from (select carrier, not {is_valid_month_sql(spec.month_column)} as bad_month, case {length_checks} end as overlong from {table})
    group by all
    """


SCHEMA_VIOLATIONS = f"{_violations_sql('subscriber_history', SUBSCRIBERS)} union all {_violations_sql('bill_history', BILLS)}"
