-- Each user seen before the last logged day, and whether they bought on it.
with events as (
    select *, timezone('UTC', ts)::date = max(timezone('UTC', ts)::date) over () as on_last_day
    from behavior_log
    where user_id is not null and ts is not null
)
select user_id, count(*) filter (on_last_day and behavior = 'buy') > 0 as bought
from events
group by user_id
having not bool_and(on_last_day)
