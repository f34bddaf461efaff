select
    pay.seq as pay_seq,
    pay.order_id,
    pay.tx_id,
    pay.ts as pay_ts,
    case
        when receipt.ts < pay.ts then 'receipt_early'
        when receipt.ts > pay.ts then 'receipt_late'
        else 'no_receipt'
    end as reason,
    receipt.seq as receipt_seq,
    (epoch_us(receipt.ts) - epoch_us(pay.ts)) / 1e6 as gap_seconds
from $logged_payments as pay
left join receipt_log as receipt on receipt.tx_id = pay.tx_id and receipt.ts is not null
where pay.seq not in (select matches.pay_seq from $matched_payments as matches)
qualify row_number() over (partition by pay.seq order by abs(gap_seconds), receipt.seq) = 1
