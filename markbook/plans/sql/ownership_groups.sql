with recursive reached as (
    select investor_id, investor_id as other from investors
    union
    select reached.investor_id, theirs.investor_id
    from reached
    join investor_portfolios own on own.investor_id = other
    join investor_portfolios theirs using (portfolio_id)
    where theirs.investor_id in (select investor_id from investors)
),
members as (select investor_id, min(other) as group_id from reached group by all)
from members
join (
    select group_id, count(distinct investor_id) as investor_count, count(distinct portfolio_id) as portfolio_count
    from members left join investor_portfolios using (investor_id)
    group by all
) using (group_id)
