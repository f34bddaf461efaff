with facts as (
    select ts, 'view' as kind, user_id::varchar as who from behavior_log where behavior = 'pv'
    union all
    select ts, 'click', null from ad_click_log
    union all
    select ts, 'install', user_id from marketing_log where behavior = 'install' and user_id is not null
    union all
    select ts, 'failure', null from login_log where event_type = 'fail'
    union all
    select create_ts, 'order', status from $logged_orders
)
select
    timezone('UTC', ts)::date as event_day,
    count(*) filter (kind = 'view') as views,
    count(distinct who) filter (kind = 'view') as visitors,
    count(*) filter (kind = 'click') as ad_clicks,
    count(distinct who) filter (kind = 'install') as installs,
    count(*) filter (kind = 'failure') as failed_logins,
    count(*) filter (kind = 'order') as orders_created,
    count(*) filter (kind = 'order' and who <> 'paid successfully') as orders_timed_out
from facts
where ts is not null
group by 1
