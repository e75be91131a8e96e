-- uses: checked_valuations, nav_rows
select sent.*,
    case
        when stored.nav_per_share is null then 'inserted'
        when stored.nav_per_share = sent.nav_per_share
            and stored.daily_change is not distinct from sent.daily_change
            and stored.daily_change_pct is not distinct from sent.daily_change_pct then 'unchanged'
        else 'updated'
    end as outcome,
    stored.nav_per_share as old_nav_per_share
from latest_nav sent left join nav_history stored using (investor_id, portfolio_id, as_of)
