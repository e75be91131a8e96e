-- uses: checked_valuations, nav_rows
select investor_id, portfolio_id, month_start, coalesce(old_days, 0) as old_days, old_mean_nav, new_days, new_mean_nav
from (select distinct investor_id, portfolio_id, date_trunc('month', as_of)::date as month_start from nav_rows)
join (
    select investor_id, portfolio_id, date_trunc('month', as_of)::date as month_start,
        count(*) as new_days, avg(nav_per_share) as new_mean_nav
    from merged_nav group by all
) using (investor_id, portfolio_id, month_start)
left join (
    select investor_id, portfolio_id, date_trunc('month', as_of)::date as month_start,
        count(*) as old_days, avg(nav_per_share) as old_mean_nav
    from nav_history group by all
) using (investor_id, portfolio_id, month_start)
