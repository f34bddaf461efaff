with orders as (
    select *, case when pay_ts is not null then greatest(epoch_us(pay_ts) - epoch_us(create_ts), 0) / 1e6 end as wait
    from $logged_orders
    where create_ts is not null
)
select
    to_timestamp((floor(epoch(create_ts) / 3600) + 1) * 3600) as window_end,
    count(*) as created,
    count(*) filter (wait < 900) as paid_in_time,
    count(*) filter (wait >= 900) as paid_late,
    count(*) filter (wait is null) as unpaid,
    paid_in_time / created as conversion,
    median(wait) as median_wait_seconds
from orders
group by 1
