-- uses: valid_ticks
select seq, ticker, trade_date, price,
    max(trade_date) over (partition by ticker order by seq) as newest_date,
    (newest_date - trade_date)::int as days_late
from valid_ticks
qualify trade_date < newest_date
