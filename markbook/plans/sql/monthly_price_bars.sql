select ticker, date_trunc('month', trade_date)::date as month_start,
    first(price order by trade_date, seq) as open_price, max(price) as high_price, min(price) as low_price,
    last(price order by trade_date, seq) as close_price, count(distinct seq) as quote_count
from ticks
where ticker is not null and trade_date is not null and price is not null
group by all
