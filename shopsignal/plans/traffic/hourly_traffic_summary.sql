with actions as (
    select
        *,
        min(ts) filter (behavior = 'pv') over (partition by user_id) as first_view
    from behavior_log
    where ts is not null and behavior in ('pv', 'cart', 'fav', 'buy')
)
select
    to_timestamp((floor(epoch(ts) / 3600) + 1) * 3600) as window_end,
    count(*) filter (behavior = 'pv') as views,
    count(*) filter (behavior = 'cart') as carts,
    count(*) filter (behavior = 'fav') as favs,
    count(*) filter (behavior = 'buy') as buys,
    count(distinct user_id) filter (behavior = 'pv') as visitors,
    count(distinct user_id) filter (ts = first_view) as new_visitors,
    count(distinct user_id) filter (behavior = 'buy') as buyers,
    views / nullif(visitors, 0) as views_per_visitor
from actions
group by 1
