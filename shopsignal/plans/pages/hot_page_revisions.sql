with counts as $page_window_counts,
published as (
    select
        window_end,
        row_number() over (partition by window_end order by first_count desc, url)::int as place,
        url as first_url,
        first_count
    from counts
    where first_count > 0
    qualify place <= 3
), revised as (
    select
        window_end,
        row_number() over (partition by window_end order by final_count desc, url)::int as place,
        url as final_url,
        final_count
    from counts
    qualify place <= 3
)
select window_end, place, first_url, first_count, final_url, final_count
from revised left join published using (window_end, place)
where final_url is distinct from first_url
