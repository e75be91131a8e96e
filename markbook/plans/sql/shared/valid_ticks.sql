checked_ticks as (
    select seq, payload, sent_at,
        if(json_type(body, 'TICK') = 'VARCHAR', body ->> 'TICK', null) as ticker,
        try_cast(body ->> 'PRICE' as decimal(12, 2)) as price,
        if(regexp_full_match(body ->> 'DATE', '\d{4}-\d\d?-\d\d?'), try_cast(body ->> 'DATE' as date), null)
            as trade_date,
        if(json_type(body, 'EXCHANGE') = 'VARCHAR', body ->> 'EXCHANGE', null) as exchange_id,
        case
            when json_type(body) is distinct from 'OBJECT' then 'bad_json'
            when coalesce(ticker, '') = '' or (body ->> 'PRICE') is null or coalesce(body ->> 'DATE', '') = ''
                then 'missing_field'
            when not regexp_full_match(body ->> 'PRICE', '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') then 'bad_number'
            when trade_date is null then 'bad_date'
            when price is null then 'overflow'
        end as reason
    from (select *, if(json_valid(payload), payload, null)::json as body from tick_messages)
),
valid_ticks as (
    select seq, ticker, price, trade_date, exchange_id, sent_at from checked_ticks where reason is null
)
