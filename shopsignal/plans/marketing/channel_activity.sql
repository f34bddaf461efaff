with panes as (
    select channel, behavior, floor(epoch(ts) / 5)::bigint as pane, count(*) as n
    from marketing_log
    where ts is not null and channel is not null and behavior <> 'uninstall'
    group by all
), days as (
    select distinct channel, behavior, floor(pane / 17280)::bigint + later as day_number
    from panes, generate_series(0, 1) as shifts(later)
), grid as (
    select channel, behavior, day_number * 17280 + step as pane from days, range(17280) as steps(step)
)
select
    to_timestamp((pane + 1) * 5 - 86400) as window_start,
    to_timestamp((pane + 1) * 5) as window_end,
    channel,
    behavior,
    (sum(n) over last_day)::bigint as events
from grid left join panes using (channel, behavior, pane)
window last_day as (partition by channel, behavior order by pane range between 17279 preceding and current row)
qualify events > 0
