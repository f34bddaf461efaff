-- The five most viewed items of every window of the behavior log.
select
    window_end,
    row_number() over (partition by window_end order by views desc, item_id)::int as place,
    item_id,
    views
from $item_view_counts
qualify place <= 5
