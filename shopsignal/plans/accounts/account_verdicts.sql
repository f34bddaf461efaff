-- Every account with its latest verdict, and whether it is held out from learning.
with mentions as (
    select * from account_reviews
    union all by name
    select user_id from ad_click_log
    union all by name
    select user_id from login_log
)
select
    user_id,
    arg_max(verdict, review_id) filter (verdict in ('abusive', 'clean')) as verdict,
    user_id % 5 = 0 as held_out
from mentions
where user_id is not null
group by user_id
