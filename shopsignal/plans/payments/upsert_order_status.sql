with events as (
    select order_id, event_type, ts from order_log
    union all
    select order_id, event_type, ts from $order_lines
), orders as (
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
    from events
    where order_id is not null and ts is not null and event_type in ('create', 'pay')
    group by order_id
)
select order_id, orders.create_ts, orders.pay_ts, earlier.status as old_status, orders.status
from orders left join $logged_orders as earlier using (order_id)
