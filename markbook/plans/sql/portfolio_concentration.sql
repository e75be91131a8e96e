-- uses: closes, last_prices
select investor_id, portfolio_id, count(*) as position_count, count(*) - count(exposure) as unpriced_count,
    coalesce(sum(exposure), 0)::decimal(18, 2) as gross_exposure,
    first(ticker order by exposure desc, ticker) filter (weight is not null) as top_ticker,
    max(weight) as top_weight, sum(weight * weight) as herfindahl
from (
    select *, abs(quantity * last_price) as exposure,
        exposure / nullif(sum(exposure) over (partition by investor_id, portfolio_id), 0) as weight
    from holdings left join last_prices using (ticker)
)
group by all
