with marked as (
    select *, epoch(window_end) - lag(epoch(window_end)) over by_item is distinct from 300 as enters
    from $logged_item_rankings
    window by_item as (partition by item_id order by window_end)
), numbered as (
    select *, sum(enters::int) over (partition by item_id order by window_end) as streak from marked
)
select
    item_id,
    min(window_end) as first_window_end,
    max(window_end) as last_window_end,
    count(*) as window_count,
    min(place) as best_place,
    max(views) as peak_views
from numbered
group by item_id, streak
