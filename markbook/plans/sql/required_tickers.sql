select investor_id, ticker, count(*) as portfolio_count, sum(quantity)::bigint as total_quantity,
    count(*) over (partition by investor_id) as required_count
from holdings
group by investor_id, ticker
