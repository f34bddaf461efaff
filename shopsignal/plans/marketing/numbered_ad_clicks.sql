-- The logged clicks, numbered within their user, ad and day at UTC+8.
select
    *,
    (timezone('UTC', ts) + interval 8 hours)::date as click_day,
    row_number() over (partition by user_id, ad_id, click_day order by ts, seq)::int as click_number
from ad_click_log
where user_id is not null and ad_id is not null and ts is not null
