emitted as (
    select c.investor_id, portfolio_id, c.seq, c.trade_date as as_of, sum(quantity * price) as total_value
    from completions c
    join holdings h using (investor_id)
    asof join valid_ticks t on t.ticker = h.ticker and t.trade_date = c.trade_date and c.seq >= t.seq
    group by all
),
emissions as (
    select investor_id, portfolio_id, seq, as_of, total_value::decimal(18, 2) as total_value,
        if(base > 0, total_value - base, 0)::decimal(18, 2) as daily_change,
        if(base > 0, sign(total_value - base) * 0.01
            * ((abs(total_value - base) * 2000000 + base * 100)::hugeint // (base * 200)::hugeint),
            0)::decimal(18, 2) as daily_change_pct
    from (
        select *, lag(total_value) over (partition by investor_id, portfolio_id order by seq) as base from emitted
    )
)
