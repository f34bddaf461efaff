-- Every receipt line as its typed record, or as its error.
with fields as (
    select
        seq,
        coalesce(len(f), 0) as field_count,
        f[1] as tx_id,
        f[2] as pay_channel,
        case when regexp_full_match(f[3], '[+-]?[0-9]+') then try_cast(f[3] as bigint) end as secs
    from (select seq, string_split(line, ',') as f from raw_lines where feed = 'receipt')
), checked as (
    select
        *,
        case
            when field_count < 3 then 'missing_fields'
            when secs is null or secs not between 0 and 4102444799 then 'bad_time'
        end as error
    from fields
)
select seq, tx_id, pay_channel, to_timestamp(secs) as ts, error from checked where error is null
union all by name
select seq, error from checked where error is not null
