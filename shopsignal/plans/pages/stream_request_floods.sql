select
    to_timestamp((floor(epoch(ts) / 60) + 1) * 60) as window_end,
    ip,
    count(*) as requests,
    count(distinct url) as urls
from access_log
where ip is not null and ts is not null
group by all
having count(*) >= 30
