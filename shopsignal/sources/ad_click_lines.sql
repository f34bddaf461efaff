-- Every ad click line as its typed record, or as its error.
with fields as (
    select
        seq,
        coalesce(len(f), 0) as field_count,
        case when regexp_full_match(f[1], '[+-]?[0-9]+') then try_cast(f[1] as bigint) end as user_id,
        case when regexp_full_match(f[2], '[+-]?[0-9]+') then try_cast(f[2] as bigint) end as ad_id,
        f[3] as province,
        f[4] as city,
        case when regexp_full_match(f[5], '[+-]?[0-9]+') then try_cast(f[5] as bigint) end as secs
    from (select seq, string_split(line, ',') as f from raw_lines where feed = 'ad_click')
), checked as (
    select
        *,
        case
            when field_count < 5 then 'missing_fields'
            when user_id is null or ad_id is null then 'bad_id'
            when secs is null or secs not between 0 and 4102444799 then 'bad_time'
        end as error
    from fields
)
select seq, user_id, ad_id, province, city, to_timestamp(secs) as ts, error from checked where error is null
union all by name
select seq, error from checked where error is not null
