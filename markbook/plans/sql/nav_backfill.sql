-- uses: calendar, trading_closes, required, valuations
select investor_id, portfolio_id, as_of, nav::decimal(10, 2) as nav_per_share,
    daily_change::decimal(10, 2) as daily_change, change::decimal(10, 2) as daily_change_per_share,
    daily_change_pct::decimal(10, 2) as daily_change_pct
from (
    select *, coalesce(share_count, 1000) as shares,
        sign(total_value) * sign(shares) * 0.01
            * (((abs(total_value)::decimal(38, 2) * 200)::hugeint + abs(shares)) // nullif(2 * abs(shares), 0))
            as nav,
        sign(daily_change) * sign(shares) * 0.01
            * (((abs(daily_change)::decimal(38, 2) * 200)::hugeint + abs(shares)) // nullif(2 * abs(shares), 0))
            as change
    from valuations left join portfolio_shares using (investor_id, portfolio_id)
)
where shares != 0 and greatest(abs(nav), abs(change), abs(daily_change), abs(daily_change_pct)) < 100000000
