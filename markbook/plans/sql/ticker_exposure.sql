-- uses: closes, last_prices
select ticker, exchange_id, count(distinct investor_id) as investor_count,
    coalesce(sum(quantity) filter (quantity > 0), 0)::bigint as long_quantity,
    coalesce(sum(quantity) filter (quantity < 0), 0)::bigint as short_quantity,
    last_price, sum(quantity * last_price) as net_value,
    sum(quantity * (last_price - base_price)) as gain_over_base
from holdings left join last_prices using (ticker) left join instruments using (ticker)
group by all
