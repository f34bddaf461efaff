with arrivals as (
    select to_timestamp((floor(epoch(ts) / 3600) + 1) * 3600) as window_end, user_id, min(seq) as seq
    from behavior_log
    where behavior = 'pv' and user_id is not null and ts is not null
    group by all
)
select *, count(*) over (partition by window_end order by seq) as visitors_so_far from arrivals
