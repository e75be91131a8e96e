month_ends as (
    select investor_id, portfolio_id, date_trunc('month', as_of)::date as month_start,
        max(as_of) as last_date, arg_max(nav_per_share, as_of) as closing_nav
    from nav_history group by all
)
