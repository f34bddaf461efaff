-- The exact answers that the Bloom filter of known visitors approximates.
select
    user_id,
    count(*) as views,
    user_id in (select user_id from behavior_log where behavior = 'pv') is true as seen_before
from $behavior_lines
where behavior = 'pv'
group by user_id
