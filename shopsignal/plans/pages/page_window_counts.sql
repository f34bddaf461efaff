-- Each URL's requests per window of the access log, before and after stragglers.
with memberships as (
    select (floor(epoch(ts) / 5) + step) * 5 as ends, url, watermark
    from $stamped_page_requests, generate_series(1, 120) as steps(step)
)
select
    to_timestamp(ends) as window_end,
    url,
    count(*) filter (watermark is null or watermark < ends) as first_count,
    count(*) filter (watermark >= ends) as stragglers,
    count(*) as final_count
from memberships
where watermark is null or watermark < ends + 60
group by ends, url
