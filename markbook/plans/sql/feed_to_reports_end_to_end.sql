-- uses: valid_ticks, required, completions, emissions
with converted as (
    select *, coalesce(share_count, 1000) as shares,
        sign(total_value) * sign(shares) * 0.01
            * (((abs(total_value)::decimal(38, 2) * 200)::hugeint + abs(shares)) // nullif(2 * abs(shares), 0))
            as nav
    from emissions left join portfolio_shares using (investor_id, portfolio_id)
),
stored as (
    select *, if(year(as_of) between 2020 and 2024, nav, null) as recent
    from converted
    where shares != 0 and greatest(abs(nav), abs(daily_change), abs(daily_change_pct)) < 100000000
    qualify seq = max(seq) over (partition by investor_id, portfolio_id, as_of)
)
select investor_id, portfolio_id, count(*) as nav_days,
    max(daily_change)::decimal(10, 2) as max_change, min(daily_change)::decimal(10, 2) as min_change,
    max(daily_change_pct)::decimal(10, 2) as max_change_pct,
    min(daily_change_pct)::decimal(10, 2) as min_change_pct,
    avg(nav) as mean_nav, stddev_samp(nav) as stddev_nav,
    avg(recent) as period_mean_nav, stddev_samp(recent) as period_stddev_nav
from stored semi join investor_portfolios using (investor_id, portfolio_id)
group by all
