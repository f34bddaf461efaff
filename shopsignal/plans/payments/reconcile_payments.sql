select
    case
        when receipt.seq is null then 'unmatched_payment'
        when pay.seq is null then 'unmatched_receipt'
        else 'matched'
    end as status,
    coalesce(pay.tx_id, receipt.tx_id) as tx_id,
    pay.seq as pay_seq,
    pay.order_id,
    pay.ts as pay_ts,
    receipt.seq as receipt_seq,
    receipt.pay_channel,
    receipt.ts as receipt_ts
from (select * from $order_lines where event_type = 'pay' and tx_id <> '') as pay
full join (select * from $receipt_lines where error is null) as receipt
    on receipt.tx_id = pay.tx_id and epoch_us(receipt.ts) - epoch_us(pay.ts) between -3e6 and 5e6
