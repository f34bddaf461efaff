with counts as (
    select
        to_timestamp((floor(epoch(ts) / 300) + step) * 300) as window_end,
        item_id,
        count(distinct user_id) as visitors
    from behavior_log, generate_series(1, 12) as steps(step)
    where behavior = 'pv' and user_id is not null and item_id is not null and ts is not null
    group by all
)
select
    window_end,
    row_number() over (partition by window_end order by visitors desc, item_id)::int as place,
    item_id,
    visitors
from counts
qualify place <= 5
