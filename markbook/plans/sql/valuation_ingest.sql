-- uses: checked_valuations
select seq, investor_id, portfolio_id, as_of, total_value, daily_change, daily_change_pct
from checked_valuations
where reason is null
