with recursive
worded as (
    select
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) as words
    from documents
),
counted as materialized (select doc_id, words, len(words) as length from worded),
placed as materialized (select doc_id, length, unnest(words) as word, unnest(range(length)) as place from counted),
postings as materialized (
    select distinct
        doc_id,
        concat_ws(
            ' ', word, lead(word, 1) over onward, lead(word, 2) over onward,
            lead(word, 3) over onward, lead(word, 4) over onward
        ) as shingle
    from placed
    window onward as (partition by doc_id order by place)
    qualify place = 0 or place < length - 4
),
sizes as (select doc_id, count(shingle) as size from documents left join postings using (doc_id) group by doc_id),
shared as (
    select one.doc_id as source, other.doc_id as target, count(*) as common
    from postings as one join postings as other using (shingle)
    group by all
),
links as materialized (
    select source, target
    from shared join sizes as one on one.doc_id = source join sizes as other on other.doc_id = target
    where 100 * common >= 80 * (one.size + other.size - common)
),
reached as (
    select doc_id, doc_id as other from documents
    union
    select doc_id, target from reached join links on source = other
)
select doc_id, size as n_shingles, min(other) as component_id from sizes join reached using (doc_id) group by all
