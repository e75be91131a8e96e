-- uses: closes, returns
select exchange_id, trade_date, count(*) as ticker_count,
    100 * exp(sum(avg(log_return)) over (partition by exchange_id order by trade_date)) as index_level
from returns join instruments using (ticker)
group by exchange_id, trade_date
