-- uses: valid_ticks, feed_closes
select ticker, trade_date, price, previous_date, base::decimal(12, 2) as previous_price,
    if(base > 0, sign(price - base) * 0.01
        * ((abs(price - base) * 2000000 + base * 100)::hugeint // (base * 200)::hugeint),
        0)::decimal(18, 2) as change_pct
from (
    select *, lag(trade_date) over by_date as previous_date, lag(price::decimal(38, 2)) over by_date as base
    from closes
    window by_date as (partition by ticker order by trade_date)
    qualify lead(trade_date) over by_date is null
)
