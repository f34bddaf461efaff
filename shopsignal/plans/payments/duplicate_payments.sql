select
    order_id,
    tx_id,
    count(*) over (partition by order_id) as order_transactions,
    count(*) over (partition by tx_id) as transaction_orders,
    count(*) as payments,
    min(ts) as first_ts
from $logged_payments
where order_id is not null
group by order_id, tx_id
qualify order_transactions > 1 or transaction_orders > 1
