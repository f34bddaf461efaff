with events as (
    select distinct * from marketing_log where user_id is not null and ts is not null
), installs as (
    select user_id, min(ts) as install_ts from events where behavior = 'install' group by user_id
)
select
    installs.user_id,
    install_ts,
    count(touch.seq) as touches,
    first(touch.channel order by touch.ts, touch.seq) as first_channel,
    last(touch.channel order by touch.ts, touch.seq) as last_channel
from installs
left join events as touch
    on touch.user_id = installs.user_id
    and touch.behavior = 'view'
    and touch.channel is not null
    and epoch_us(install_ts) - epoch_us(touch.ts) between 0 and 86400e6
group by installs.user_id, install_ts
