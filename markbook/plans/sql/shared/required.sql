required as (
    select investor_id, ticker, count(*) over (partition by investor_id) as required_count
    from (select distinct investor_id, ticker from holdings)
)
