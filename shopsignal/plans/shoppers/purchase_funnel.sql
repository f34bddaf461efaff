with journeys as (
    select
        category_id,
        string_agg(
            case behavior when 'pv' then 'v' when 'cart' then 's' when 'fav' then 's' when 'buy' then 'b' end,
            '' order by ts, seq
        ) as steps
    from behavior_log
    where columns(*) is not null
    group by user_id, item_id, category_id
)
select
    category_id,
    count(*) as viewed,
    count(*) filter (steps like '%v%s%') as saved,
    count(*) filter (steps like '%v%s%b%') as bought,
    count(*) filter (steps like '%v%b%' and steps not like '%v%s%b%') as bought_directly,
    (bought + bought_directly) / viewed as conversion
from journeys
where steps like '%v%'
group by category_id
