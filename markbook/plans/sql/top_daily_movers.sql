select as_of, if(daily_change_pct > 0, 'gain', 'loss') as side,
    row_number() over (
        partition by as_of, side order by abs(daily_change_pct) desc, investor_id, portfolio_id
    )::int as place,
    investor_id, portfolio_id, daily_change_pct, daily_change
from nav_history
where daily_change_pct != 0
qualify place <= 5
