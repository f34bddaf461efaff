with sightings as (
    select distinct floor(epoch(ts) / 300) as pane, user_id
    from behavior_log
    where behavior = 'pv' and user_id is not null and ts is not null
)
select to_timestamp((pane + step) * 300) as window_end, count(distinct user_id) as visitors
from sightings, generate_series(1, 288) as steps(step)
group by all
