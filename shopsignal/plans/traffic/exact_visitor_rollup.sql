-- The exact figures that the visitor sketches estimate.
select
    grain,
    timezone('UTC', date_trunc(grain, timezone('UTC', ts))) as period_start,
    count(*) as views,
    count(distinct user_id) as visitors
from behavior_log, unnest(['day', 'hour', 'week']) as grains(grain)
where behavior = 'pv' and user_id is not null and ts is not null
group by all
