select ticker, trade_date, price, seq, exchange_id, count(*) over day as quote_count
from (select distinct * from ticks where ticker is not null and trade_date is not null and price is not null)
window day as (partition by ticker, trade_date)
qualify seq = max(seq) over day
