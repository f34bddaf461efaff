with active as (
    select distinct user_id, timezone('UTC', ts)::date as active_day
    from behavior_log
    where behavior = 'pv' and user_id is not null and ts is not null
), cohorts as (
    select user_id, min(active_day) as cohort_day, count(*) over (partition by min(active_day)) as cohort_size
    from active
    group by user_id
)
select
    cohort_day,
    (active_day - cohort_day)::int as days_later,
    count(*) as visitors,
    cohort_size,
    count(*) / cohort_size as retention
from active join cohorts using (user_id)
group by cohort_day, active_day, cohort_size
