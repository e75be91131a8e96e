last_prices as (select ticker, arg_max(price, trade_date) as last_price from closes group by all)
