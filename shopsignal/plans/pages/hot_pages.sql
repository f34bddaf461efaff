with stamped as (
    select *, max(epoch(ts)) over (order by seq rows between unbounded preceding and 1 preceding) - 1 as watermark
    from $access_lines
    where error is null
), counts as (
    select (floor(epoch(ts) / 5) + step) * 5 as ends, url, count(*) as requests
    from stamped, generate_series(1, 120) as steps(step)
    where http_method = 'GET' and (watermark is null or watermark < ends + 60)
    group by all
)
select
    to_timestamp(ends) as window_end,
    row_number() over (partition by ends order by requests desc, url)::int as place,
    url,
    requests
from counts
qualify place <= 3
