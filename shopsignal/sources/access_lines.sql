-- Every web server log line as its typed record, or as its error.
with fields as (
    select seq, f, try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') as parsed
    from (select seq, string_split(line, ' ') as f from raw_lines where feed = 'access')
), checked as (
    select
        *,
        case
            when f is null or len(f) < 7 then 'missing_fields'
            when parsed is null or strftime(parsed, '%d/%m/%Y:%H:%M:%S') <> f[4] then 'bad_time'
            when not isfinite(parsed) or year(parsed) not between 1970 and 2099 then 'bad_time'
        end as error
    from fields
)
select seq, f[1] as ip, f[2] as user_id, to_timestamp(epoch(parsed)) as ts, f[6] as http_method, f[7] as url, error
from checked
where error is null
union all by name
select seq, error from checked where error is not null
