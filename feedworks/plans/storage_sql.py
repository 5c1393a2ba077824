"""DuckDB statements of the queries in :mod:`feedworks.plans.storage`."""

from feedworks.plans.history_sql import BILL_QUARTER
from feedworks.schemas import BILLS, SUBSCRIBERS

_FINITE_TOTAL = "sum(bill_total) filter (isfinite(bill_total)) as bill_total"

WAREHOUSE_CATALOG = " union all ".join(
    f"""select '{spec.name}' as table_name, '{field.name}' as column_name, {position} as position,
               '{field.data_type}' as data_type, {field.max_length or "null"}::int as max_length,
               {field.required} as required, count(*) as row_count from {table}"""
    for table, spec in (("subscriber_history", SUBSCRIBERS), ("bill_history", BILLS))
    for position, field in enumerate(spec.fields, start=1)
)

SINK_KEYED_LAYOUT = f"""
select phone_number, coalesce(registrations, 0) as registrations, coalesce(bills, 0) as bills, last_import_month,
       bill_total
from (select phone_number, count(*) as registrations, max(import_month) as last_import_month from subscriber_history
      group by 1)
full join (select phone_number, count(*) as bills, {_FINITE_TOTAL} from bill_history group by 1) using (phone_number)
"""

RECONCILE_BILLED_NUMBERS = f"""
with registered as (
    select carrier, phone_number, count(*) as registrations, list(dob) filter (dob is not null) as dobs,
           list(province) filter (province is not null) as provinces
    from subscriber_history group by all
), pairs as (
    select coalesce(r.carrier, b.carrier) as carrier, coalesce(r.phone_number, b.phone_number) as phone_number,
           coalesce(max(registrations), 0) as registrations, count(b.phone_number) as bills, {_FINITE_TOTAL},
           if(count(dobs) > 0, count(*) filter (not list_contains(dobs, dob)), null) as dob_conflicts,
           if(count(provinces) > 0, count(*) filter (not list_contains(provinces, province)), null)
               as province_conflicts
    from registered r
    full join bill_history b on r.carrier is not distinct from b.carrier and r.phone_number = b.phone_number
    group by 1, 2
)
select carrier, phone_number,
       case when bills = 0 then 'unbilled' when registrations > 0 then 'matched'
            when phone_number in (select phone_number from registered) then 'other_carrier' else 'unregistered'
       end as status,
       * exclude (carrier, phone_number)
from pairs
"""

COMPACT_BILLS = f"""
select {BILL_QUARTER} as quarter, sum(copies)::bigint as rows_before, count(*) as rows_after,
       count(distinct phone_number) as numbers, {_FINITE_TOTAL}
from (select *, count(*) as copies from bill_history group by all) group by 1
"""

EXPORT_TO_DATABASE = f"""
select carrier, issue_month, count(*) as row_count, count(distinct phone_number) as numbers,
       min(active_date) as first_active, sum(ll_call)::bigint as ll_call, {_FINITE_TOTAL}
from bill_history
where {" and ".join(f"coalesce(length({f.name}), 0) <= {f.max_length}" for f in BILLS.fields if f.max_length)}
group by carrier, issue_month
"""

SORT_ROWS = """
select row_number() over (
           order by province nulls last, dob nulls last, phone_number, import_month nulls last, fullname nulls last
       ) as position, province, dob, phone_number, import_month, fullname
from subscriber_history
"""

PAGE_ROWS = f"{SORT_ROWS} qualify position between 101 and 1100"
