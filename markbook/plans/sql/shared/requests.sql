requests as (
    select distinct request_id, investor_id, portfolio_id,
        coalesce(period_start, date '2020-01-01') as period_start,
        coalesce(period_end, date '2024-12-31') as period_end
    from report_requests
)
