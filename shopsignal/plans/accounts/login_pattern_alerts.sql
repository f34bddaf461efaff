with in_time as (
    select *, max(epoch(ts)) over (order by seq rows between unbounded preceding and 1 preceding) as newest
    from $login_lines
    where error is null
    qualify newest is null or newest < epoch(ts) + 3
)
select
    seq,
    user_id,
    lag(ts) over by_user as first_fail_ts,
    ts as last_fail_ts,
    'login fail 2 times in 2s.' as msg
from in_time
window by_user as (partition by user_id order by ts, seq)
qualify event_type = 'fail'
    and lag(event_type) over by_user = 'fail'
    and epoch_us(last_fail_ts) - epoch_us(first_fail_ts) < 2e6
