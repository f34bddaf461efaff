select
    ad_id,
    click_day,
    count(*) as click_count,
    count(*) filter (click_number <= 100) as billable,
    count(*) filter (click_number > 100) as dropped,
    count(distinct user_id) as user_count,
    count(*) filter (click_number = 101) as blacklisted_users,
    dropped / click_count as dropped_share
from $numbered_ad_clicks
group by ad_id, click_day
