select
    user_id,
    count(*) filter (behavior = 'pv') as views,
    count(distinct item_id) filter (behavior = 'pv') as items,
    count(distinct floor(epoch(ts) / 3600)) filter (behavior = 'pv') as active_hours,
    count(*) filter (behavior in ('cart', 'fav', 'buy')) as actions,
    active_hours >= 48 and views > 100 * actions as crawler
from behavior_log
where user_id is not null and ts is not null
group by user_id
having views > 0
