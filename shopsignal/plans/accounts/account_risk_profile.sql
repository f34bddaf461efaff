with alerts as (
    select user_id, count(*) as login_alerts from $logged_failure_pairs group by user_id
), warnings as (
    select user_id, count(*) as click_warnings from $blacklist_warnings group by user_id
), failures as (
    select user_id, count(*) as failed_logins, count(distinct ip) as failed_from
    from login_log
    where event_type = 'fail' and ts is not null
    group by user_id
), purchases as (
    select user_id, count(*) as buys from behavior_log where behavior = 'buy' and ts is not null group by user_id
)
select
    user_id,
    coalesce(failed_logins, 0) as failed_logins,
    coalesce(failed_from, 0) as failed_from,
    coalesce(login_alerts, 0) as login_alerts,
    coalesce(click_warnings, 0) as click_warnings,
    coalesce(buys, 0) as buys
from (select * from alerts full join warnings using (user_id))
left join failures using (user_id)
left join purchases using (user_id)
