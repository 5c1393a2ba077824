"""Brute-force DuckDB queries for the corpus reports that can be expressed in SQL."""

NEAREST_VECTORS = """
with vectors as (
    select vec_id, [floor(256 * x::double) for x in embedding] as v from embeddings
    where len([x for x in embedding if isfinite(x)]) = len(embedding)
), scores as (
    select q.vec_id as query_id, c.vec_id, list_inner_product(q.v, c.v)::bigint as score
    from vectors q join vectors c on q.vec_id % 50 = 0 and q.vec_id != c.vec_id
)
select query_id, (row_number() over (partition by query_id order by score desc, vec_id))::int as rank, vec_id, score
from scores qualify rank <= 5
"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_OVERLAP = f"""
with docs as (select doc_id, {_WORDS_SQL} as words from documents),
items as (select item_id, {_WORDS_SQL} as words, least(len(words), 10) as width from benchmark where width > 0),
item_windows as (
    select item_id, unnest([words[i : i + width - 1] for i in range(1, len(words) - width + 2)]) as passage from items
), doc_windows as (
    select doc_id, i, words[i : i + width - 1] as passage
    from docs, (select distinct width from items), unnest(range(1, len(words) - width + 2)) as starts(i)
), hits as (
    select doc_id, count(distinct place) as n_hit, list_sort(list_distinct(list(item_id::varchar))) as ids
    from (
        select doc_id, item_id, unnest(range(i, i + len(passage))) as place
        from doc_windows join item_windows using (passage)
    )
    group by 1
)
select doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit, coalesce(len(ids), 0) as n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) as items_sha256, hits.n_hit is not null as contaminated
from docs left join hits using (doc_id)
"""
