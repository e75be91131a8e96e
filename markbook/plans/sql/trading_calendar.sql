-- uses: calendar
select trade_date, row_number() over (order by trade_date)::int as day_number,
    (isodow(trade_date) - 1)::int as weekday_number, date_trunc('month', trade_date)::date as month_start,
    lag(trade_date) over (order by trade_date) as previous_trade_date
from calendar
where trade_date between date '2000-01-01' and (select max(trade_date) from ticks)
