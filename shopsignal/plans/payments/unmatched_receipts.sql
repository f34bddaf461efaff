with payments as (
    select *, translate(trim(tx_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as spelling
    from $logged_payments
), receipts as (
    select *, translate(trim(tx_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as spelling
    from receipt_log
    where ts is not null and seq not in (select receipt_seq from $matched_payments)
)
select
    seq as receipt_seq,
    tx_id,
    pay_channel,
    ts as receipt_ts,
    case
        when coalesce(tx_id, '') = '' then 'no_tx_id'
        when tx_id in (select tx_id from payments) then 'out_of_time'
        when spelling in (select spelling from payments) then 'id_spelling'
        else 'no_payment'
    end as reason
from receipts
