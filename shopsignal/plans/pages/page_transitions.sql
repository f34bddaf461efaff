select
    from_url,
    url as to_url,
    count(*) as moves,
    count(*) / sum(count(*)) over (partition by from_url) as move_share,
    sum(pause_micros) / 1e6 / count(*) as mean_seconds
from $visited_pages
where from_url is not null
group by from_url, url
