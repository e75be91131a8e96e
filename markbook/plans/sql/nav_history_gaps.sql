-- uses: calendar
select investor_id, portfolio_id, min(trade_date) as gap_start, max(trade_date) as gap_end,
    count(*)::int as missing_days
from (
    select *, lag(as_of) over (partition by investor_id, portfolio_id order by as_of) as previous from nav_history
    qualify as_of - previous > 1
)
join calendar on trade_date > previous and trade_date < as_of
group by investor_id, portfolio_id, as_of
