with views as (
    select ts, user_id, list_transform(string_split(user_id::varchar, ''), lambda digit: ascii(digit)::bigint) as codes
    from behavior_log
    where behavior = 'pv' and user_id is not null and ts is not null
)
select
    to_timestamp((floor(epoch(ts) / 3600) + 1) * 3600) as window_end,
    bits::bigint as bits,
    count(distinct user_id) as visitors,
    count(distinct list_reduce(list_prepend(0, codes), lambda h, code: (61 * h + code) % bits)) as bitmap_visitors,
    (visitors - bitmap_visitors) / visitors as undercount
from views, (values (64), (4096), (1048576), (536870912)) as sizes(bits)
group by 1, 2
