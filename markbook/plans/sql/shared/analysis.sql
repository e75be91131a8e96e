years as (
    select investor_id, portfolio_id, year(as_of)::int as nav_year,
        max(daily_change) as max_change, min(daily_change) as min_change,
        max(daily_change_pct) as max_change_pct, min(daily_change_pct) as min_change_pct
    from nav_history group by all
),
months as (
    select investor_id, portfolio_id, date_trunc('month', as_of)::date as month_start,
        (sign(sum(nav)) * 0.000001
            * (((abs(sum(nav)) * 2000000)::hugeint + count(nav)) // (2 * count(nav)))
        )::decimal(14, 6) as mean_nav
    from (select *, nav_per_share as nav from nav_history) group by all
),
totals as (
    select investor_id, portfolio_id,
        max(daily_change) as max_change, min(daily_change) as min_change,
        max(daily_change_pct) as max_change_pct, min(daily_change_pct) as min_change_pct,
        (sign(sum(nav)) * 0.000001
            * (((abs(sum(nav)) * 2000000)::hugeint + count(nav)) // (2 * count(nav)))
        )::decimal(14, 6) as mean_nav,
        stddev_samp(nav) as stddev_nav,
        (sign(sum(recent)) * 0.000001
            * (((abs(sum(recent)) * 2000000)::hugeint + count(recent)) // (2 * count(recent)))
        )::decimal(14, 6) as period_mean_nav,
        stddev_samp(recent) as period_stddev_nav
    from (
        select *, nav_per_share as nav, if(year(as_of) between 2020 and 2024, nav, null) as recent
        from nav_history semi join investor_portfolios using (investor_id, portfolio_id)
    )
    group by all
),
analysis as (
    select investor_id, portfolio_id, max_change, min_change, max_change_pct, min_change_pct,
        yearly, mean_nav, stddev_nav, period_mean_nav, period_stddev_nav, monthly
    from totals
    join (
        select investor_id, portfolio_id,
            list(struct_pack(nav_year, max_change, min_change, max_change_pct, min_change_pct) order by nav_year)
                as yearly
        from years group by all
    ) using (investor_id, portfolio_id)
    join (
        select investor_id, portfolio_id,
            list(struct_pack(month_start, mean_nav) order by month_start desc) as monthly
        from months group by all
    ) using (investor_id, portfolio_id)
)
