select to_timestamp((floor(epoch(ts) / 300) + step) * 300) as window_end, item_id, count(*) as views
from behavior_log, generate_series(1, 12) as steps(step)
where behavior = 'pv' and item_id is not null and ts is not null
group by all
