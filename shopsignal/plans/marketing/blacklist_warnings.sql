select user_id, ad_id, click_day, seq, ts, 'Click ad over 100 times today.' as msg
from $numbered_ad_clicks
where click_number = 101
