-- uses: checked_valuations, nav_rows
select seq, investor_id, portfolio_id, as_of, shares as share_count, default_shares,
    nav_per_share, daily_change, daily_change_per_share, daily_change_pct
from checked_nav
where refusal is null
