investor_days as (
    select investor_id, trade_date, required_count, count(*) as priced_count
    from required join closes using (ticker)
    group by all
)
