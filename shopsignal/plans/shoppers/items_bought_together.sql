with purchases as (
    select user_id, item_id, count(*) over (partition by item_id) as buyers
    from behavior_log
    where behavior = 'buy' and user_id is not null and item_id is not null
    group by user_id, item_id
)
select
    a.item_id as item_a,
    b.item_id as item_b,
    count(*) as shared_buyers,
    a.buyers as buyers_a,
    b.buyers as buyers_b,
    count(*) * (select count(distinct user_id) from purchases) / (a.buyers * b.buyers) as lift
from purchases as a join purchases as b on a.user_id = b.user_id and a.item_id < b.item_id
group by a.item_id, b.item_id, a.buyers, b.buyers
having count(*) >= 2
