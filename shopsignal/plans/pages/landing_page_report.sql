with marked as (
    select *, epoch(ts) - lag(epoch(ts)) over (partition by ip order by ts, seq) > 1800 as resumes
    from $access_lines
    where http_method = 'GET'
), numbered as (
    select *, count(*) filter (resumes) over (partition by ip order by ts, seq) as visit from marked
), visits as (
    select
        timezone('UTC', min(ts))::date as visit_day,
        first(url order by ts, seq) as landing_url,
        count(*) as requests,
        count(distinct url) = 1 as bounced,
        epoch(max(ts)) - epoch(min(ts)) as seconds
    from numbered
    group by ip, visit
)
select
    visit_day,
    landing_url,
    count(*) as visits,
    sum(requests)::bigint as requests,
    count(*) filter (bounced) as bounces,
    bounces / count(*) as bounce_rate,
    avg(seconds) as mean_seconds
from visits
group by visit_day, landing_url
