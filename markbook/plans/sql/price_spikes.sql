-- uses: closes
select ticker, trade_date, price, list_sort(recent)[11] as median_price
from (
    select *, list(price) over by_date as recent from closes
    window by_date as (partition by ticker order by trade_date rows between 21 preceding and 1 preceding)
)
where len(recent) = 21 and abs(price - median_price) * 10 > abs(median_price) * 3
