with sized as (select *, count(*) over (partition by investor_id, portfolio_id) as size from holdings)
select a.investor_id as investor_a, a.portfolio_id as portfolio_a,
    b.investor_id as investor_b, b.portfolio_id as portfolio_b,
    count(*) as shared_count, max(a.size + b.size) - count(*) as combined_count,
    shared_count / combined_count as similarity
from sized a join sized b on a.ticker = b.ticker and a.investor_id < b.investor_id
group by investor_a, portfolio_a, investor_b, portfolio_b
having 2 * shared_count >= combined_count
