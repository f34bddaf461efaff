with records as (
    select *, floor(epoch(ts) / 5)::bigint as pane, row_number() over (partition by user_id, ad_id order by seq) as nth
    from $ad_click_lines
    where error is null
), closers as (
    select distinct pane, min(seq) over (order by pane desc) as closed_seq from records
)
select to_timestamp(number * 5) as window_end, province, count(*) as click_count, closed_seq
from (select seq, province, pane + step as number from records, generate_series(1, 720) as steps(step) where nth <= 100)
asof left join closers on number <= closers.pane
where coalesce(closed_seq >= seq, true)
group by number, province, closed_seq
