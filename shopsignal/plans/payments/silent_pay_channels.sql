with marked as (
    select *, epoch_us(ts) - lag(epoch_us(ts)) over (partition by pay_channel order by ts) > 1800e6 as resumes
    from receipt_log
    where pay_channel is not null and ts is not null
), numbered as (
    select *, count(*) filter (resumes) over (partition by pay_channel order by ts) as stretch from marked
)
select
    pay_channel,
    max(ts) + interval 30 minutes as alarm_ts,
    min(ts) as active_since,
    count(*) as receipts,
    (alarm_ts + interval 300001 milliseconds <= (
        select date_trunc('millisecond', max(ts)) from marked where ts <= now() + interval 1 day
    )) is not true as is_open
from numbered
group by pay_channel, stretch
