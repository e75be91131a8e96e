-- uses: closes, valid_ticks
select ticker, trade_date, coalesce(feed.price, closes.price) as price, closes.price as old_price,
    case when feed.price is null then 'kept' when closes.price is null then 'inserted'
        when feed.price = closes.price then 'unchanged' else 'updated' end as outcome
from closes
full join (select ticker, trade_date, arg_max(price, seq) as price from valid_ticks group by all) feed
    using (ticker, trade_date)
