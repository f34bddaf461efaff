with lags as (
    select receipt_seq as seq, max(epoch_us(receipt_ts) - epoch_us(pay_ts)) as lag_micros
    from $matched_payments
    group by receipt_seq
)
select
    to_timestamp((floor(epoch(ts) / 3600) + 1) * 3600) as window_end,
    pay_channel,
    count(*) as receipts,
    count(lag_micros) as matched_receipts,
    count(lag_micros) / count(*) as match_rate,
    sum(lag_micros) / 1e6 / count(lag_micros) as mean_lag_seconds
from receipt_log left join lags using (seq)
where pay_channel is not null and ts is not null
group by 1, 2
