checked_valuations as (
    select seq, payload,
        if(json_type(body, 'investor_id') = 'VARCHAR', body ->> 'investor_id', null) as investor_id,
        if(json_type(body, 'portfolio_id') = 'VARCHAR', body ->> 'portfolio_id', null) as portfolio_id,
        if(regexp_full_match(body ->> 'date', '\d{4}-\d\d?-\d\d?'), try_cast(body ->> 'date' as date), null)
            as as_of,
        [body ->> 'value', body ->> 'change', body ->> 'change_pct'] as numbers,
        try_cast(numbers[1] as decimal(18, 2)) as total_value,
        try_cast(numbers[2] as decimal(18, 2)) as daily_change,
        try_cast(numbers[3] as decimal(18, 2)) as daily_change_pct,
        case
            when json_type(body) is distinct from 'OBJECT' then 'bad_json'
            when coalesce(investor_id, '') = '' or coalesce(portfolio_id, '') = ''
                or coalesce(body ->> 'date', '') = '' or numbers[1] is null then 'missing_field'
            when false in [regexp_full_match(n, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') for n in numbers]
                then 'bad_number'
            when as_of is null then 'bad_date'
            when list_count(numbers) > list_count([total_value, daily_change, daily_change_pct]) then 'overflow'
        end as reason
    from (select *, if(json_valid(payload), payload, null)::json as body from valuation_messages)
)
