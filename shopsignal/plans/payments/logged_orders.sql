-- Each logged order's earliest creation and payment, and the outcome that they amount to.
select
    order_id,
    min(ts) filter (event_type = 'create') as create_ts,
    min(ts) filter (event_type = 'pay') as pay_ts,
    case
        when pay_ts is null then 'order timeout'
        when create_ts is null then 'paid but create not found log'
        when epoch_us(pay_ts) - epoch_us(create_ts) < 900e6 then 'paid successfully'
        else 'paid but already timeout'
    end as status
from order_log
where order_id is not null and ts is not null and event_type in ('create', 'pay')
group by order_id
