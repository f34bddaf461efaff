with records as (
    select 'behavior_log' as log_name, seq, ts from behavior_log
    union all
    select 'access_log' as log_name, seq, ts from access_log
    union all
    select 'ad_click_log' as log_name, seq, ts from ad_click_log
    union all
    select 'login_log' as log_name, seq, ts from login_log
    union all
    select 'order_log' as log_name, seq, ts from order_log
    union all
    select 'receipt_log' as log_name, seq, ts from receipt_log
), lags as (
    select log_name, (max(epoch_us(ts)) over (partition by log_name order by seq) - epoch_us(ts)) / 1e6 as behind
    from records
    where ts is not null
)
select
    log_name,
    count(*) as records,
    count(*) filter (behind > 0) as out_of_order,
    count(*) filter (behind > 1) as over_1s,
    count(*) filter (behind > 3) as over_3s,
    count(*) filter (behind > 60) as over_60s,
    max(behind) as max_lag_seconds
from lags
group by log_name
