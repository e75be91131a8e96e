-- uses: valid_ticks, required, completions
with days as (
    select investor_id, trade_date, count(seq) as completions, max(seq) as emptied
    from (select distinct investor_id, trade_date from arrivals)
    left join completions using (investor_id, trade_date)
    group by all
),
slots as (
    select *, last_seq is not null and (emptied is null or last_seq > emptied) as buffered
    from days
    join required using (investor_id)
    left join (select ticker, trade_date, max(seq) as last_seq from valid_ticks group by all)
        using (ticker, trade_date)
)
select investor_id, trade_date, completions, count(*) filter (buffered) as buffered_count,
    list(ticker order by ticker) filter (not buffered) as missing_tickers
from slots
group by all
having buffered_count > 0
