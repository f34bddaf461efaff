select
    click_day,
    province,
    row_number() over (partition by click_day, province order by count(*) desc, ad_id)::int as place,
    ad_id,
    count(*) as click_count
from $capped_ad_clicks
where province is not null
group by click_day, province, ad_id
qualify place <= 3
