with events as (
    select *, row_number() over (partition by user_id order by ts, seq) as step
    from (select distinct * from marketing_log where columns(*) is not null)
), viewed as (
    select user_id, min(step) as step, arg_min(channel, step) as channel
    from events
    where behavior = 'view'
    group by user_id
), downloaded as (
    select user_id, min(events.step) as step
    from events join viewed using (user_id)
    where behavior = 'download' and events.step > viewed.step
    group by user_id
), installed as (
    select user_id, min(events.step) as step
    from events join downloaded using (user_id)
    where behavior = 'install' and events.step > downloaded.step
    group by user_id
), uninstalled as (
    select user_id, min(events.step) as step
    from events join installed using (user_id)
    where behavior = 'uninstall' and events.step > installed.step
    group by user_id
)
select
    channel,
    count(*) as viewed,
    count(downloaded.step) as downloaded,
    count(installed.step) as installed,
    count(uninstalled.step) as uninstalled,
    count(installed.step) / count(*) as install_rate
from viewed
left join downloaded using (user_id)
left join installed using (user_id)
left join uninstalled using (user_id)
group by channel
