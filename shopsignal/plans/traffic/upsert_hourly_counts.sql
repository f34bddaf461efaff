with events as (
    select user_id, behavior, ts, 'kept' as kind from behavior_log
    union all
    select user_id, behavior, ts, 'inserted' from $behavior_lines
)
select
    to_timestamp((floor(epoch(ts) / 3600) + 1) * 3600) as window_end,
    count(*) as views,
    count(distinct user_id) as visitors,
    case when count(distinct kind) = 1 then min(kind) else 'updated' end as change_kind
from events
where behavior = 'pv' and ts is not null
group by 1
