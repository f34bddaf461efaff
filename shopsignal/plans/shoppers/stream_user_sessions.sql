with marked as (
    select *, epoch_us(ts) - lag(epoch_us(ts)) over (partition by user_id order by ts) > 1800e6 as opens
    from behavior_log
    where user_id is not null and ts is not null
), numbered as (
    select *, count(*) filter (opens) over (partition by user_id order by ts) as visit from marked
)
select
    user_id,
    min(ts) as session_start,
    max(ts) as session_end,
    count(*) as events,
    count(*) filter (behavior = 'pv') as views,
    count(*) filter (behavior = 'buy') as buys
from numbered
group by user_id, visit
