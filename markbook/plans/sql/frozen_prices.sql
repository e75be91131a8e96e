-- uses: closes
select ticker, min(trade_date) as first_date, max(trade_date) as last_date, count(*) as close_count, price
from (
    select *, row_number() over (partition by ticker order by trade_date)
        - row_number() over (partition by ticker, price order by trade_date) as run
    from closes
)
group by ticker, price, run
having count(*) >= 3
