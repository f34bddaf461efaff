select
    to_timestamp((floor(epoch(ts) / 60) + step) * 60) as window_end,
    ip,
    count(distinct user_id) as accounts,
    count(*) as failures
from login_log, generate_series(1, 10) as steps(step)
where event_type = 'fail' and user_id is not null and ip is not null and ts is not null
group by all
having accounts >= 10
