select * from $numbered_ad_clicks where click_number <= 100
