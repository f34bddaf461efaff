with clock as (select max(ts) as newest from $behavior_lines where behavior = 'pv' and ts <= now() + interval 1 day)
select *, coalesce(window_end + interval 10 minutes >= (from clock), true) as is_open from $hot_items
