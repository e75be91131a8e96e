grid as (
    select ticker, trade_date, exchange_id
    from instruments, calendar
    where trade_date between (select min(trade_date) from ticks) and (select max(trade_date) from ticks)
)
