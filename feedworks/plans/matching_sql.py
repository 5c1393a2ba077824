"""DuckDB statements of the queries in :mod:`feedworks.plans.matching` that need neither tokens nor fuzzy matches."""

from feedworks.plans.standardization_sql import scrub_text_sql, stripped

ENRICH_BATCHED = f"""
with judged as (
    select record_id, birth_year, {stripped(scrub_text_sql("birth_year"))} as repaired,
           case when coalesce(birth_year, '') = '' then 'skipped'
                when regexp_full_match(birth_year, '[0-9]{{4}}') then 'direct'
                when regexp_full_match(repaired, '[0-9]{{4}}') then 'repaired'
                else 'default' end as outcome
    from person_records
)
select record_id,
       (case outcome when 'direct' then birth_year when 'repaired' then repaired when 'default' then '-1' end)::int
           as value,
       outcome
from judged
"""
