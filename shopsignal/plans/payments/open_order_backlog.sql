with minutes as (
    select *, to_timestamp((floor(epoch(create_ts) / 60) + step) * 60) as minute_ts
    from $logged_orders, generate_series(0, 16) as steps(step)
)
select minute_ts, count(*) as open_orders, count(*) filter (status <> 'paid successfully') as will_time_out
from minutes
where create_ts <= minute_ts
    and minute_ts < create_ts + interval 15 minutes
    and (pay_ts is null or minute_ts < pay_ts)
group by minute_ts
