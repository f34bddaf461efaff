with confirmations as (
    select
        order_id,
        count(distinct tx_id) as transactions,
        first(pay_channel order by receipt_ts, receipt_seq) as pay_channel
    from $matched_payments
    group by order_id
)
select
    order_id,
    case
        when pay_ts is null then 'unpaid'
        when transactions is null then 'unconfirmed'
        when create_ts is null then 'no_create'
        when status = 'paid successfully' then 'settled'
        else 'paid_late'
    end as settlement,
    coalesce(transactions, 0) as confirmed,
    pay_channel
from $logged_orders left join confirmations using (order_id)
