"""DuckDB statements of the queries in :mod:`feedworks.plans.history`."""

from feedworks.plans.standardization_sql import name_key
from feedworks.plans.statistics_sql import is_valid_month_sql

_REGISTRATION_COLUMNS = "import_month, update_date, carrier, idcard, fullname, dob, address, province, pay_type"
_LATEST_FIRST_ORDER = ", ".join(
    f"{name} desc nulls last" for name in _REGISTRATION_COLUMNS.split(", ")
)
_VALID_MONTH_HISTORY = f"select phone_number, {_REGISTRATION_COLUMNS} from subscriber_history where {is_valid_month_sql('import_month')}"

BILL_QUARTER = f"""
case when {is_valid_month_sql("issue_month")} then issue_month[:4] || 'Q' || (try_cast(issue_month[5:] as int) + 2) // 3
     else 'unknown' end
"""

CURRENT_REGISTRATIONS = f"{_VALID_MONTH_HISTORY} qualify row_number() over (partition by phone_number order by {_LATEST_FIRST_ORDER}) = 1"

_MONTHLY_REGISTRATIONS = f"""
{_VALID_MONTH_HISTORY} qualify row_number() over (partition by phone_number, import_month order by {_LATEST_FIRST_ORDER}) = 1
"""

SUBSCRIBER_VERSIONS = f"""
with starts as (
    select *, row_number() over w as place, count(*) over (partition by phone_number) as places
    from ({_MONTHLY_REGISTRATIONS}) window w as (partition by phone_number order by import_month)
    qualify place = 1 or carrier is distinct from lag(carrier) over w or idcard is distinct from lag(idcard) over w
            or pay_type is distinct from lag(pay_type) over w
)
select phone_number, (row_number() over w)::int as version_no, carrier, idcard, pay_type, import_month as valid_from,
       lead(import_month) over w as valid_to, coalesce(lead(place) over w, places + 1) - place as deliveries
from starts window w as (partition by phone_number order by import_month)
"""

CARRIER_SWITCHES = f"""
with versions as ({SUBSCRIBER_VERSIONS})
select b.valid_from as import_month, a.carrier as from_carrier, b.carrier as to_carrier, count(*) as switches,
       count(*) filter (a.idcard = b.idcard) as same_owner
from versions a join versions b on a.phone_number = b.phone_number and a.version_no + 1 = b.version_no
where a.carrier != b.carrier group by all
"""

NUMBERS_PER_ID = f"""
select idcard, count(*) as numbers, count(distinct carrier) as carriers, count(distinct dob) as birth_dates,
       count(distinct {name_key("fullname")}) as names
from ({CURRENT_REGISTRATIONS}) where idcard is not null group by idcard having count(*) > 1
"""

BILLS_WITH_REGISTRATION = f"""
select b.*, r.import_month, r.carrier, r.idcard, r.dob, r.province
from (
    select phone_number, issue_month, count(*) as bills, sum(bill_total) filter (isfinite(bill_total)) as bill_total
    from bill_history where {is_valid_month_sql("issue_month")} group by phone_number, issue_month
) b asof left join ({_MONTHLY_REGISTRATIONS}) r on b.phone_number = r.phone_number and b.issue_month >= r.import_month
"""

TRIMMED_REVENUE_BY_PROVINCE = f"""
with bills as (
    select {BILL_QUARTER} as quarter, carrier, province, bill_total
    from (select distinct * from bill_history) where {is_valid_month_sql("issue_month")} and isfinite(bill_total)
), judged as (
    select *, quantile_cont(bill_total, 0.25) over w as q1, quantile_cont(bill_total, 0.75) over w as q3,
           bill_total between q1 - 1.5 * (q3 - q1) and q3 + 1.5 * (q3 - q1) as usual
    from bills window w as (partition by quarter, carrier)
)
select quarter, carrier, province, count(*) as bills, count(*) filter (not usual) as outliers,
       sum(bill_total) as revenue,
       median(bill_total) as median_bill, sum(if(usual, bill_total, 0)) as trimmed_revenue
from judged group by all
"""

USAGE_FEATURES = f"""
with months as (
    select phone_number, issue_month, coalesce(sum(ll_call), 0)::bigint as call_seconds,
           coalesce(sum(bill_total) filter (isfinite(bill_total)), 0) as spend,
           issue_month[:4]::int * 12 + issue_month[5:]::int as month_no
    from (select distinct * from bill_history) where {is_valid_month_sql("issue_month")} group by phone_number, issue_month
)
select a.phone_number, a.issue_month, a.call_seconds, a.spend,
       max(b.spend) filter (b.month_no = a.month_no - 1) as previous_spend, count(*)::int as months_3m,
       avg(b.spend) as mean_spend_3m, max(b.spend) as max_spend_3m, avg(b.call_seconds) as mean_call_seconds_3m
from months a join months b on a.phone_number = b.phone_number and b.month_no between a.month_no - 2 and a.month_no
group by a.phone_number, a.issue_month, a.call_seconds, a.spend
"""
