closes as (
    select ticker, trade_date, arg_max(price, seq) as price
    from ticks
    where ticker is not null and trade_date is not null and price is not null
    group by all
)
