select investor_id, portfolio_id, total_quantity, coalesce(s.share_count, 1000) as share_count,
    case when s.share_count is null then 'default_used' when s.share_count = 0 then 'zero_shares'
        when total_quantity is null then 'no_holdings' when s.share_count != total_quantity then 'differs'
        else 'matches' end as finding
from (select investor_id, portfolio_id, sum(quantity)::bigint as total_quantity from holdings group by all)
full join portfolio_shares s using (investor_id, portfolio_id)
