with orders as (
    select *, coalesce(epoch_us(pay_ts) - epoch_us(create_ts) between 0 and 900e6, false) as met
    from $logged_orders
), outcomes as (
    select order_id, status as msg, pay_ts as decided_ts from orders where met
    union all
    select order_id, 'order timeout', create_ts + interval 15 minutes from orders where not met
    union all
    select order_id, 'paid but create not found log', pay_ts from orders where not met
)
select order_id, msg, case when msg = 'paid successfully' then 'paid' else 'timeout' end as label, decided_ts
from outcomes
where decided_ts is not null
