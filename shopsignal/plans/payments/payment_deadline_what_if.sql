with counted as (
    select
        deadline_minutes,
        count(create_ts) as created,
        count(*) filter (pay_ts < create_ts + to_minutes(deadline_minutes)) as paid_in_time,
        count(*) filter (pay_ts >= create_ts + to_minutes(deadline_minutes)) as paid_late,
        count(create_ts) filter (pay_ts is null) as unpaid,
        paid_late + unpaid as timed_out
    from unnest([1, 2, 5, 10, 15, 20, 30, 60, 120]) as deadlines(deadline_minutes)
    left join $logged_orders on create_ts is not null
    group by deadline_minutes
)
select
    *,
    timed_out - (select timed_out from counted where deadline_minutes = 15) as extra_timeouts,
    timed_out / nullif(created, 0) as timeout_rate
from counted
