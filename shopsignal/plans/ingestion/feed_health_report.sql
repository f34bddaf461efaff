with checked as (
    select seq, ts, error, ',' as separator, 5 as width from $behavior_lines
    union all
    select seq, ts, error, ' ', 7 from $access_lines
    union all
    select seq, ts, error, ',', 5 from $ad_click_lines
    union all
    select seq, ts, error, ',', 4 from $login_lines
    union all
    select seq, ts, error, ',', 4 from $order_lines
    union all
    select seq, ts, error, ',', 3 from $receipt_lines
), landed as (
    select *, seq > min(seq) over (partition by feed, line) as is_repeat from raw_lines
)
select
    feed,
    count(*) as line_count,
    count(error) as malformed,
    count(*) filter (error is null and len(string_split(line, separator)) > width) as extra_fields,
    count(*) filter (error is null and is_repeat) as repeated,
    min(ts) as first_ts,
    max(ts) as last_ts
from checked join landed using (seq)
group by feed
