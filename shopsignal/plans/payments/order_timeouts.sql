with events as (
    select
        *,
        min(ts) filter (event_type = 'pay') over (partition by order_id order by ts desc, seq desc) as next_pay,
        coalesce(epoch(next_pay) - epoch(ts) < 900, false) as in_time
    from $order_lines
    where error is null
)
select
    seq,
    order_id,
    case when in_time then 'paid' else 'timeout' end as label,
    case when in_time then 'paid successfully' else 'timeout：' || (epoch_ms(ts) + 900000) end as msg
from events
where event_type = 'create'
