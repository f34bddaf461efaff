with clicks as $numbered_ad_clicks,
sizes as (
    select 'daily' as reset_rule, user_id, count(*) as n from clicks group by user_id, ad_id, click_day
    union all
    select 'never', user_id, count(*) from clicks group by user_id, ad_id
), trials as (
    select * from unnest([3, 10, 50, 100, 200]) as caps(cap), unnest(['daily', 'never']) as resets(reset_rule)
)
select
    cap,
    reset_rule,
    sum(least(coalesce(n, 0), cap))::bigint as passed,
    sum(greatest(coalesce(n, 0) - cap, 0))::bigint as dropped,
    count(*) filter (n > cap) as warnings,
    count(distinct user_id) filter (n > cap) as warned_users
from trials left join sizes using (reset_rule)
group by cap, reset_rule
