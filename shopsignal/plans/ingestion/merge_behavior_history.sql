with offered as (
    select user_id, item_id, category_id, behavior, ts from $behavior_lines where error is null
), facts as (
    select ts, 'stored' as kind from behavior_log
    union all
    select ts, 'offered' from offered
    union all
    select ts, 'inserted'
    from (select * from offered except select user_id, item_id, category_id, behavior, ts from behavior_log)
)
select
    timezone('UTC', ts)::date as event_day,
    count(*) filter (kind = 'stored') as rows_before,
    count(*) filter (kind = 'inserted') as inserted,
    count(*) filter (kind = 'offered') - inserted as skipped,
    rows_before + inserted as rows_after
from facts
where ts is not null
group by 1
