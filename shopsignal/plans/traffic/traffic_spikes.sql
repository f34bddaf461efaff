with counts as (
    select (floor(epoch(ts) / 300) + 1) * 300 as ends, item_id, count(*) as n
    from behavior_log
    where behavior = 'pv' and ts is not null
    group by all
), periods as (
    select
        ends,
        sum(n)::bigint as views,
        first(item_id order by n desc, item_id) filter (item_id is not null) as top_item_id,
        max(n) filter (item_id is not null) as top_item_views
    from counts
    group by ends
)
select
    to_timestamp(ends) as window_end,
    views,
    coalesce(sum(views) over hour_before, 0)::bigint as prior_views,
    top_item_id,
    top_item_views
from periods
window hour_before as (order by ends range between 3600 preceding and 300 preceding)
qualify views >= 10 and 4 * views > prior_views
