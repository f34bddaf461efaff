-- The page requests of known addresses, each with the page that it was a move from, if any.
select
    url,
    epoch_us(ts) - lag(epoch_us(ts)) over by_address as pause_micros,
    case when pause_micros <= 1800e6 then lag(url) over by_address end as from_url
from access_log
where http_method = 'GET' and ip is not null and url is not null and ts is not null
window by_address as (partition by ip order by ts, seq)
