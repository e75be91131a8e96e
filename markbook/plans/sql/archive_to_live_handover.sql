-- uses: calendar, trading_closes, required, valuations, valid_ticks
with recursive quotes as (
    select seq, ticker, trade_date, price from valid_ticks
    union all
    select (select coalesce(min(seq), 0) - 1 from valid_ticks), ticker, trade_date, price from closes
),
arrivals as (from quotes join required using (ticker)),
emptied as (
    -- A date that the archive valued starts after the archive's closes, and any other before them.
    select investor_id, trade_date, min(seq) - if(count(was_valued) > 0, 0, 1) as seq, 0 as number
    from arrivals
    left join (select distinct investor_id, as_of as trade_date, true as was_valued from valued)
        using (investor_id, trade_date)
    group by all
    union all
    select investor_id, trade_date, max(entered), number + 1
    from (
        select investor_id, trade_date, number, required_count, ticker, min(arrivals.seq) as entered
        from emptied join arrivals using (investor_id, trade_date)
        where arrivals.seq > emptied.seq
        group by all
    )
    group by investor_id, trade_date, number
    having count(*) = max(required_count)
),
emitted as (
    select investor_id, portfolio_id, null::bigint as seq, as_of, total_value from valued
    union all
    select c.investor_id, portfolio_id, c.seq, c.trade_date, sum(quantity * price)
    from (from emptied where number > 0) c
    join holdings h using (investor_id)
    asof join quotes q on q.ticker = h.ticker and q.trade_date = c.trade_date and c.seq >= q.seq
    group by all
),
measured as (
    select *, coalesce(share_count, 1000) as shares,
        sign(total_value) * sign(shares) * 0.01
            * (((abs(total_value) * 200)::hugeint + abs(shares)) // nullif(2 * abs(shares), 0)) as nav,
        if(base > 0, total_value - base, 0) as change,
        if(base > 0, sign(total_value - base) * 0.01
            * ((abs(total_value - base) * 2000000 + base * 100)::hugeint // (base * 200)::hugeint), 0) as change_pct
    from (
        select *,
            lag(total_value) over (partition by investor_id, portfolio_id order by seq nulls first, as_of) as base
        from emitted
    )
    left join portfolio_shares using (investor_id, portfolio_id)
)
select investor_id, portfolio_id, as_of, nav::decimal(10, 2) as nav_per_share,
    change::decimal(10, 2) as daily_change, change_pct::decimal(10, 2) as daily_change_pct
from measured
where shares != 0 and greatest(abs(nav), abs(change), abs(change_pct)) < 100000000
qualify row_number() over (partition by investor_id, portfolio_id, as_of order by seq desc nulls last) = 1
