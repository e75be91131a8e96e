-- uses: valid_ticks
select seq, ticker, trade_date, price
from valid_ticks
qualify price is distinct from lag(price) over (partition by ticker, trade_date order by seq)
