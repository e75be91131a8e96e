closes as (select ticker, trade_date, arg_max(price, seq) as price from valid_ticks group by all)
