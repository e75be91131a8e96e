valued as (
    select investor_id, portfolio_id, trade_date as as_of, sum(quantity * price) as total_value
    from holdings
    join closes using (ticker)
    semi join (
        select investor_id, trade_date from required join closes using (ticker)
        group by all having count(*) = max(required_count)
    ) using (investor_id, trade_date)
    group by all
),
valuations as (
    select investor_id, portfolio_id, as_of, total_value::decimal(18, 2) as total_value,
        if(base > 0, total_value - base, 0)::decimal(18, 2) as daily_change,
        if(base > 0, sign(total_value - base) * 0.01
            * ((abs(total_value - base) * 2000000 + base * 100)::hugeint // (base * 200)::hugeint),
            0)::decimal(18, 2) as daily_change_pct
    from (
        select *, lag(total_value) over (partition by investor_id, portfolio_id order by as_of) as base from valued
    )
)
