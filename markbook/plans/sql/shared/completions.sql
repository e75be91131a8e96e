arrivals as (from valid_ticks join required using (ticker)),
completions as (
    with recursive emptied as (
        select investor_id, trade_date, min(seq) - 1 as seq, 0 as number from arrivals group by all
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
    )
    from emptied where number > 0
)
