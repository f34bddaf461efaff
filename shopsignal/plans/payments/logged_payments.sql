-- The logged payments that name a transaction.
select seq, order_id, tx_id, ts from order_log where event_type = 'pay' and tx_id <> '' and ts is not null
