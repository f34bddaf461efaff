with recursive logins as materialized (
    select * from login_log where user_id is not null and event_type is not null and ts is not null
), failures as materialized (
    select
        user_id,
        ts,
        epoch_us(ts) as micros,
        count(*) filter (event_type <> 'fail') over (partition by user_id order by ts, seq) as run,
        min(micros) filter (event_type <> 'fail') over (partition by user_id order by ts desc, seq desc) as success
    from logins
    qualify event_type = 'fail'
), successors as materialized (
    select distinct opener.user_id, opener.run, opener.micros as opened, later.micros as next_opened
    from failures as opener
    asof join failures as later
        on later.user_id = opener.user_id and later.run = opener.run and opener.micros + 2000000 < later.micros
), openings as (
    select user_id, run, min(micros) as opened from failures group by user_id, run
    union all
    select user_id, run, next_opened from openings join successors using (user_id, run, opened)
), raised as (
    select 'burst' as rule, user_id, max(ts) as ts
    from openings join failures using (user_id, run)
    where micros - opened between 0 and 2e6 and (success is null or success - opened > 2e6)
    group by user_id, run, opened
    having count(*) >= 2
    union all
    select 'pair_by_arrival', user_id, ts
    from logins
    window by_user as (partition by user_id order by seq)
    qualify event_type = 'fail'
        and lag(event_type) over by_user = 'fail'
        and epoch_us(ts) - lag(epoch_us(ts)) over by_user < 2e6
    union all
    select 'pair_by_event_time', user_id, last_fail_ts from $logged_failure_pairs
)
select timezone('UTC', ts)::date as event_day, rule, count(*) as alerts, count(distinct user_id) as accounts
from raised
group by all
