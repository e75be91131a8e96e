returns as (
    select *, lag(price) over (partition by ticker order by trade_date) as previous_price,
        ln((price * 100)::bigint / (previous_price * 100)::bigint) as log_return
    from closes
    where price > 0
    qualify previous_price is not null
)
