-- Every login line as its typed record, or as its error.
with fields as (
    select
        seq,
        coalesce(len(f), 0) as field_count,
        case when regexp_full_match(f[1], '[+-]?[0-9]+') then try_cast(f[1] as bigint) end as user_id,
        f[2] as ip,
        f[3] as event_type,
        case when regexp_full_match(f[4], '[+-]?[0-9]+') then try_cast(f[4] as bigint) end as secs
    from (select seq, string_split(line, ',') as f from raw_lines where feed = 'login')
), checked as (
    select
        *,
        case
            when field_count < 4 then 'missing_fields'
            when user_id is null then 'bad_id'
            when secs is null or secs not between 0 and 4102444799 then 'bad_time'
        end as error
    from fields
)
select seq, user_id, ip, event_type, to_timestamp(secs) as ts, error from checked where error is null
union all by name
select seq, error from checked where error is not null
