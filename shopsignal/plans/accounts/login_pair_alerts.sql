select
    seq,
    user_id,
    lag(ts) over by_user as first_fail_ts,
    ts as last_fail_ts,
    'login fail 2 times in 2s.' as msg
from $login_lines
where error is null
window by_user as (partition by user_id order by seq)
qualify event_type = 'fail'
    and lag(event_type) over by_user = 'fail'
    and epoch_us(last_fail_ts) - epoch_us(first_fail_ts) < 2e6
