with counts as (
    select to_timestamp((floor(epoch(ts) / 300) + step) * 300) as window_end, item_id, count(*) as views
    from $behavior_lines, generate_series(1, 12) as steps(step)
    where behavior = 'pv'
    group by all
)
select
    window_end,
    row_number() over (partition by window_end order by views desc, item_id)::int as place,
    item_id,
    views
from counts
qualify place <= 5
