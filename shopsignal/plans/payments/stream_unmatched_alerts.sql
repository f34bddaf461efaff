with records as (
    select seq, tx_id, ts, true as is_order, event_type = 'pay' and tx_id <> '' as waits
    from $order_lines
    where error is null
    union all
    select seq, tx_id, ts, false, true from $receipt_lines where error is null
), clocks as (
    select
        seq,
        max(ts) filter (is_order) over (order by seq) as newest_order,
        max(ts) filter (not is_order) over (order by seq) as newest_receipt
    from records
), waiting as (
    select
        *,
        ts - if(is_order, interval 3 seconds, interval 5 seconds) as earliest_ts,
        ts + if(is_order, interval 5 seconds, interval 3 seconds) as deadline_ts
    from records
    where waits
), judged as (
    select
        seq,
        if(is_order, 'unmatched pays', 'unmatched receipts') as label,
        tx_id,
        deadline_ts,
        (
            select min(seq) from clocks
            where seq >= own.seq and newest_order > own.deadline_ts and newest_receipt > own.deadline_ts
        ) as raised_seq,
        (
            select min(seq) from waiting
            where tx_id = own.tx_id and is_order <> own.is_order and ts between own.earliest_ts and own.deadline_ts
        ) as cleared_seq
    from waiting as own
)
from judged where cleared_seq is null or cleared_seq > raised_seq
