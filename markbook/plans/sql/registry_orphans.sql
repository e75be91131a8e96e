select source_table, investor_id, portfolio_id,
    investor_id not in (select investor_id from investors) as unknown_investor,
    portfolio_id not in (select portfolio_id from portfolios) as unknown_portfolio,
    row_count
from (
    select 'holdings' as source_table, investor_id, portfolio_id, count(*) as row_count from holdings group by all
    union all
    select 'nav_history', investor_id, portfolio_id, count(*) from nav_history group by all
    union all
    select 'registry_updates', investor_id, portfolio_id, count(*) from registry_updates
    where entity = 'ownership' and investor_id is not null and portfolio_id is not null group by all
)
where unknown_investor or unknown_portfolio
