select to_timestamp((floor(epoch(ts) / 3600) + 1) * 3600) as window_end, count(distinct user_id) as visitors
from $behavior_lines
where behavior = 'pv'
group by all
