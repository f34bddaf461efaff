with records as (
    select *, floor(epoch(ts) / 5)::bigint as pane from marketing_log where ts is not null
), closers as (
    select distinct pane, min(seq) over (order by pane desc) as closed_seq from records
), windows as (
    select number, closed_seq
    from (select distinct floor(pane / 17280)::bigint * 17280 as day_start from records)
    cross join unnest(range(day_start, day_start + 2 * 17280)) as numbers(number)
    asof left join closers on number <= closers.pane
    group by all
)
select
    to_timestamp(number * 5 - 86400) as window_start,
    to_timestamp(number * 5) as window_end,
    channel,
    behavior,
    count(*) as events,
    closed_seq
from records join windows on number between pane + 1 and pane + 17280
where channel is not null and behavior <> 'uninstall' and coalesce(closed_seq >= seq, true)
group by number, channel, behavior, closed_seq
