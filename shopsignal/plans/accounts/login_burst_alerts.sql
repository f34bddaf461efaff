with recursive failures as materialized (
    select
        user_id,
        epoch(ts) as secs,
        count(*) filter (event_type <> 'fail') over (partition by user_id order by ts, seq) as run,
        min(epoch(ts)) filter (event_type <> 'fail') over (partition by user_id order by ts desc, seq desc) as success
    from $login_lines
    where error is null
    qualify event_type = 'fail'
), successors as materialized (
    select distinct opener.user_id, opener.run, opener.secs as opened, later.secs as next_opened
    from failures as opener
    asof join failures as later
        on later.user_id = opener.user_id and later.run = opener.run and opener.secs + 2 < later.secs
), openings as (
    select user_id, run, min(secs) as opened from failures group by user_id, run
    union all
    select user_id, run, next_opened from openings join successors using (user_id, run, opened)
)
select
    user_id,
    to_timestamp(opened) as first_fail_ts,
    to_timestamp(max(secs)) as last_fail_ts,
    count(*) as failures,
    'login fail in 2s for' || count(*) || 'times.' as msg
from openings join failures using (user_id, run)
where secs between opened and opened + 2 and (success is null or success > opened + 2)
group by user_id, run, opened
having count(*) >= 2
