select
    buy.seq as buy_seq,
    buy.user_id,
    buy.item_id,
    buy.ts as buy_ts,
    count(*) as alerts,
    max(alert.last_fail_ts) as last_alert_ts
from behavior_log as buy
join $logged_failure_pairs as alert
    on alert.user_id = buy.user_id and epoch_us(buy.ts) - epoch_us(alert.last_fail_ts) between 0 and 86400e6
where buy.behavior = 'buy'
group by all
