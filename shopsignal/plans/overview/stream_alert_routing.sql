select 'login' as label, seq, user_id as subject_id, last_fail_ts as alert_ts from $logged_failure_pairs
union all
select 'warning', seq, user_id, ts from $blacklist_warnings
union all
select 'timeout', min(seq), order_id, create_ts + interval 15 minutes
from $logged_orders join order_log using (order_id)
where status <> 'paid successfully' and event_type = 'create' and ts = create_ts
group by order_id, create_ts
