-- The logged page requests, each with the watermark at its arrival in epoch seconds.
select *, max(epoch(ts)) over (order by seq rows between unbounded preceding and 1 preceding) - 1 as watermark
from access_log
where ts is not null
qualify http_method = 'GET' and url is not null
