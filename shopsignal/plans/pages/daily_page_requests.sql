-- The exact counts among which the heavy pages are sought.
select
    timezone('UTC', ts)::date as event_day,
    url,
    count(*) as requests,
    (sum(count(*)) over (partition by event_day))::bigint as day_requests
from access_log
where http_method = 'GET' and url is not null and ts is not null
group by event_day, url
