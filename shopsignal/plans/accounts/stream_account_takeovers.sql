with logins as (
    select
        *,
        count(*) filter (event_type <> 'fail') over (by_user rows between unbounded preceding and 1 preceding) as run,
        lag(ts, 3) over by_user as third_last_ts,
        count(*) filter (event_type <> 'fail') over (partition by user_id, ip order by ts, seq) as address_uses
    from login_log
    where user_id is not null and event_type is not null and ts is not null
    window by_user as (partition by user_id order by ts, seq)
)
select
    seq,
    user_id,
    ip,
    ts,
    count(*) over by_run - 1 as failures,
    min(ts) over by_run as first_fail_ts,
    case when ip is not null then address_uses = 1 end as new_address
from logins
window by_run as (partition by user_id, run)
qualify event_type <> 'fail' and failures >= 3 and epoch_us(ts) - epoch_us(third_last_ts) < 60e6
