with counts as (
    select to_timestamp((floor(epoch(ts) / 3600) + 1) * 3600) as window_end, category_id, item_id, count(*) as views
    from behavior_log
    where behavior = 'pv' and item_id is not null and category_id is not null and ts is not null
    group by all
)
select
    window_end,
    category_id,
    row_number() over (partition by window_end, category_id order by views desc, item_id)::int as place,
    item_id,
    views,
    views / sum(views) over (partition by window_end, category_id) as view_share
from counts
qualify place <= 5
