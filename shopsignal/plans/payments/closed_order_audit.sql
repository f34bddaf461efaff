with marked as (
    select *, epoch(ts) - lag(epoch(ts)) over (partition by order_id order by ts) > 900 as resumes
    from $order_lines
    where event_type in ('create', 'pay')
), numbered as (
    select *, count(*) filter (resumes) over (partition by order_id order by ts) as stretch from marked
), outcomes as (
    select
        order_id,
        min(ts) filter (event_type = 'create') as create_ts,
        min(ts) filter (event_type = 'pay') as pay_ts,
        case
            when pay_ts is null then 'order timeout'
            when create_ts is null then 'paid but create not found log'
            when epoch(pay_ts) - epoch(create_ts) < 900 then 'paid successfully'
            else 'paid but already timeout'
        end as msg,
        max(ts) + interval 30 minutes < (select max(ts) from marked where ts <= now() + interval 1 day) as is_closed
    from numbered
    group by order_id, stretch
)
select
    order_id,
    create_ts,
    pay_ts,
    case when msg = 'paid successfully' then 'paid' else 'timeout' end as label,
    msg,
    is_closed is not true as is_open
from outcomes
