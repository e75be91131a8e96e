with falls as (
    select *, max(nav_per_share) over (partition by investor_id, portfolio_id order by as_of) as peak,
        (((peak - nav_per_share) * 2000000 + peak * 100)::hugeint // nullif(peak * 200, 0)::hugeint) * 0.01 as fall
    from nav_history
    qualify peak > 0
),
troughs as (
    select investor_id, portfolio_id, fall, peak, as_of as trough_date from falls
    qualify row_number() over (partition by investor_id, portfolio_id order by fall desc, as_of) = 1
)
select investor_id, portfolio_id, fall::decimal(18, 2) as max_drawdown_pct, peak as peak_nav,
    min(as_of) filter (nav_per_share = peak) as peak_date, trough_date,
    min(as_of) filter (as_of > trough_date and nav_per_share >= peak) as recovery_date
from troughs join nav_history using (investor_id, portfolio_id)
group by all
