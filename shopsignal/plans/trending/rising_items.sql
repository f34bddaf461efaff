with counts as $item_view_counts,
gains as (
    select now.*, coalesce(earlier.views, 0) as previous_views, now.views - previous_views as gain
    from counts as now
    left join counts as earlier
        on earlier.item_id = now.item_id and epoch(earlier.window_end) = epoch(now.window_end) - 3600
)
select
    window_end,
    row_number() over (partition by window_end order by gain desc, item_id)::int as place,
    item_id,
    views,
    previous_views,
    gain
from gains
where gain > 0
qualify place <= 5
