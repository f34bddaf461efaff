-- Each day's sorted waits from creation to payment, of which the latency percentiles are taken.
select
    timezone('UTC', create_ts)::date as event_day,
    list_sort(list(greatest(epoch_us(pay_ts) - epoch_us(create_ts), 0) / 1e6)) as waits
from $logged_orders
where create_ts is not null and pay_ts is not null
group by event_day
