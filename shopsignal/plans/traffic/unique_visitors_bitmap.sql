with views as (
    select ts, list_transform(string_split(user_id::varchar, ''), lambda digit: ascii(digit)::bigint) as codes
    from $behavior_lines
    where behavior = 'pv'
)
select
    to_timestamp((floor(epoch(ts) / 3600) + 1) * 3600) as window_end,
    count(distinct list_reduce(codes, lambda h, code: (61 * h + code) % 536870912)) as visitors
from views
group by all
