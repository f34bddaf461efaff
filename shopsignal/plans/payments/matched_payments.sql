select
    pay.tx_id,
    pay.seq as pay_seq,
    pay.order_id,
    pay.ts as pay_ts,
    receipt.seq as receipt_seq,
    receipt.pay_channel,
    receipt.ts as receipt_ts
from $logged_payments as pay
join receipt_log as receipt
    on receipt.tx_id = pay.tx_id and epoch_us(receipt.ts) - epoch_us(pay.ts) between -3e6 and 5e6
