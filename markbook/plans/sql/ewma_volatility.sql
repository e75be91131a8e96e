with recursive numbered as materialized (
    select investor_id, portfolio_id, as_of, pow(daily_change_pct, 2) as square,
        row_number() over (partition by investor_id, portfolio_id order by as_of) as number
    from nav_history where daily_change_pct is not null
),
variances as (
    select investor_id, portfolio_id, as_of, number + 1 as number, square as variance from numbered where number = 1
    union all
    select investor_id, portfolio_id, numbered.as_of, number + 1, 0.94 * variance + 0.06 * square
    from numbered join variances using (investor_id, portfolio_id, number)
)
select investor_id, portfolio_id, as_of, sqrt(variance) as volatility_pct from variances
