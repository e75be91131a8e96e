closes as (
    select ticker, trade_date, arg_max(price, seq) as price
    from ticks semi join calendar using (trade_date)
    where ticker is not null and price is not null
    group by all
)
