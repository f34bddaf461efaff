with passed as (
    select ts, province, (timezone('UTC', ts) + interval 8 hours)::date as click_day
    from $ad_click_lines
    where error is null
    qualify row_number() over (partition by user_id, ad_id, click_day order by ts, seq) <= 100
)
select to_timestamp((floor(epoch(ts) / 5) + step) * 5) as window_end, province, count(*) as click_count
from passed, generate_series(1, 720) as steps(step)
group by all
