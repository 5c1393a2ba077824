"""DuckDB statements of the queries in :mod:`feedworks.plans.statistics`, and the fragments they are made of."""

from feedworks.plans.defaults import FIRST_HALF_YEAR, SECOND_HALF_YEAR
from feedworks.schemas import MEASURES


def is_valid_month_sql(expr: str) -> str:
    """Return a SQL predicate that checks whether ``expr`` is a valid ``yyyyMM`` month label."""
    return rf"regexp_full_match({expr}, '\d{{4}}(0[1-9]|1[0-2])')"


def quantile(percent: int | str, values: str = "sorted") -> str:
    """Return SQL for an interpolated quantile of a sorted list, computing its position with integer arithmetic."""
    scaled_index = f"(len({values}) - 1) * ({percent})"
    lower = f"{values}[{scaled_index} // 100 + 1]"
    upper = f"{values}[({scaled_index} + 99) // 100 + 1]"
    return f"({lower} + ({upper} - {lower}) * ({scaled_index} % 100) / 100)"


def psi_sql(samples_query: str, edge_expr: str) -> str:
    """Return SQL for the bins and PSI of each ``period`` of a ``series`` against the period flagged ``is_baseline``.

    ``edge_expr`` computes bin edge ``k`` from the baseline's ``sorted`` values.
    """
    return f"""
    with samples as ({samples_query}),
    baselines as (select series, list(value order by value) as sorted from samples where is_baseline group by series),
    edges as (select series, k, {edge_expr} as edge from (select *, unnest(range(11)) as k from baselines)),
    bins as (
        select series, (k + 1)::int as bin, edge as lower_edge,
               lead(edge) over (partition by series order by k) as upper_edge
        from edges qualify upper_edge is not null
    ),
    counts as (
        select series, period, is_baseline, bin, lower_edge, upper_edge, count(*) as size,
               count(*) filter (value >= lower_edge and (value < upper_edge
                   or bin = 10 and value = upper_edge)) as inside
        from samples join bins using (series) group by all
    ),
    shares as (select *, if(inside = 0, 0.0001::double, inside / size) as share from counts)
    select series, a.period, e.period as baseline, bin, e.lower_edge, e.upper_edge, a.size as actual_size,
           e.inside as expected_count, a.inside as actual_count,
           sum((e.share - a.share) * ln(e.share / a.share)) over (partition by series, a.period) as psi
    from shares e join shares a using (series, bin) where e.is_baseline
    """


DECILE_EDGE = quantile("10 * k")
_EQUAL_WIDTH_EDGE = (
    "if(k = 10, sorted[-1], sorted[1] + (sorted[-1] - sorted[1]) * k / 10)"
)

MEASURE_VALUES = " union all ".join(
    f"select carrier, issue_month, '{name}' as measure, {name}::double as value "
    f"from bill_history where isfinite({name})"
    for name in MEASURES
)

_SORTED_VALUES = f"select measure, list(value order by value) as sorted from ({MEASURE_VALUES}) group by measure"

_TRIMMED_VALUES = f"""
select measure, value from ({MEASURE_VALUES})
join (select measure, {quantile(1)} as low, {quantile(99)} as high from ({_SORTED_VALUES})) using (measure)
where value between low and high
"""

_HALF_YEAR_SAMPLES = f"""
select measure as series, issue_month in {FIRST_HALF_YEAR} as is_baseline, if(is_baseline, 1, 2) as period, value
from ({MEASURE_VALUES}) where issue_month in {FIRST_HALF_YEAR + SECOND_HALF_YEAR}
"""

QUANTILE_SUMMARY = f"""
with banded as (
    select measure, 'all' as band, value from ({MEASURE_VALUES}) union all select measure, 'trimmed', value
    from ({_TRIMMED_VALUES})
), figures as (
    select measure, band, list(value order by value) as sorted, avg(value) as mean_value,
           first(value order by repeats desc, value) as mode_value
    from (select *, count(*) over (partition by measure, band, value) as repeats from banded) group by all
)
select measure, band, coalesce(len(sorted), 0) as value_count,
       {", ".join(f"{quantile(percent)} as p{percent:02d}" for percent in (1, 5, 10, 25, 50, 75, 90, 95, 99))},
       sorted[1] as min_value, sorted[-1] as max_value, mean_value, mode_value
from (select measure, unnest(['all', 'trimmed']) as band from (select unnest({list(MEASURES)}) as measure))
left join figures using (measure, band)
"""

HISTOGRAM = f"""
with kept as (select value from ({_TRIMMED_VALUES}) where measure = 'bill_total'),
shape as (
    select sorted[1] as least, sorted[-1] as most, len(sorted) as n, {quantile(75)} - {quantile(25)} as iqr
    from (select list(value order by value) as sorted from kept having count(*) > 0)
), grid as (
    select least - if(least = most, 0.5, 0) as low, most + if(least = most, 0.5, 0) as high,
           if(least = most, 1, ceil(greatest(log2(n) + 1,
               if(iqr = 0, 0, (most - least) / (2 * iqr / cbrt(n))))))::int as bins
    from shape
), edges as (
    select bin::int as bin, bins, low + (high - low) * (bin - 1) / bins as lower_edge,
           if(bin = bins, high, low + (high - low) * bin / bins) as upper_edge
    from (select *, unnest(range(1, bins + 1)) as bin from grid)
)
select bin, lower_edge, upper_edge, count(value) filter (value < upper_edge or bin = bins) as value_count
from edges left join kept on value between lower_edge and upper_edge group by bin, lower_edge, upper_edge
"""

DENSITY_CURVE = f"""
with kept as (select * from ({_TRIMMED_VALUES}) where measure = 'bill_total'),
grid as (
    select measure, point::int as point, h, if(point = 200, high, low + (high - low) * (point - 1) / 199) as x
    from (
        select measure, min(value) as low, max(value) as high, stddev_samp(value) * pow(count(*), -0.2) as h,
               unnest(range(1, 201)) as point
        from kept group by measure having min(value) < max(value)
    )
)
select point, x, avg(exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi()))) as density
from grid join kept using (measure) group by point, x
"""

_OUTLIER_FLAGGED_BILLS = f"""
with fences as (
    select measure, q1 - 1.5 * (q3 - q1) as low, q3 + 1.5 * (q3 - q1) as high
    from (select measure, {quantile(25)} as q1, {quantile(75)} as q3 from ({_SORTED_VALUES}))
)
select *, coalesce({
    " or ".join(
        f"not isnan({name}) and {name} not between (select low from fences where measure = '{name}')"
        f" and (select high from fences where measure = '{name}')"
        for name in ("ll_call", "bill_total", "main_balance")
    )
}, false) as is_outlier
from bill_history
"""

FILTER_OUTLIERS = f"""
select issue_month, phone_number, carrier, ll_call, bill_total, main_balance from ({_OUTLIER_FLAGGED_BILLS})
where not is_outlier
"""

OUTLIER_REPORT = f"""
select carrier, count(*) as row_count, count(*) filter (is_outlier) as removed, row_count - removed as kept,
       removed / row_count as removed_share, kept / row_count as kept_share
from ({_OUTLIER_FLAGGED_BILLS}) group by carrier
"""

FILTER_QUANTILE_BAND = f"""
with totals as (select sorted from ({_SORTED_VALUES}) where measure = 'bill_total')
select issue_month, phone_number, carrier, bill_total from bill_history
where bill_total between (select {quantile(5)} from totals) and (select {quantile(95)} from totals)
"""

_BIN_COLUMNS = "bin, lower_edge, upper_edge, expected_count, actual_count, psi"

PSI_EQUAL_WIDTH = f"""
select {_BIN_COLUMNS} from ({psi_sql(_HALF_YEAR_SAMPLES, _EQUAL_WIDTH_EDGE)}) where series = 'bill_total' and period = 2
"""

PSI_QUANTILE = f"""
select {_BIN_COLUMNS} from ({psi_sql(_HALF_YEAR_SAMPLES, DECILE_EDGE)}) where series = 'll_data' and period = 2
"""

PSI_BY_COLUMN = f"""
with sizes as (
    select measure, count(*) filter (period = 1) as expected_size, count(*) filter (period = 2) as actual_size,
           unnest(['bins', 'quantiles']) as bucket_type
    from (select unnest({list(MEASURES)}) as measure) left join ({_HALF_YEAR_SAMPLES}) on series = measure group by measure
), indexes as (
    select series as measure, 'bins' as bucket_type, psi from ({psi_sql(_HALF_YEAR_SAMPLES, _EQUAL_WIDTH_EDGE)})
    where period = 2 and bin = 1
    union all
    select series, 'quantiles', psi from ({psi_sql(_HALF_YEAR_SAMPLES, DECILE_EDGE)}) where period = 2 and bin = 1
)
select measure, bucket_type, expected_size, actual_size, psi from sizes left join indexes using (measure, bucket_type)
"""

_CARRIER_MONTH_SAMPLES = f"""
select [carrier, measure] as series, issue_month as period, value,
       issue_month = min(issue_month) over (partition by carrier, measure) as is_baseline
from ({MEASURE_VALUES}) where carrier is not null and {is_valid_month_sql("issue_month")}
"""

MONTHLY_DRIFT = f"""
select series[1] as carrier, series[2] as measure, period as issue_month, baseline as baseline_month,
       actual_size as value_count, psi
from ({psi_sql(_CARRIER_MONTH_SAMPLES, DECILE_EDGE)}) where bin = 1
"""
