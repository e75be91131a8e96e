-- uses: calendar
with newest as (select max(as_of) as day from nav_history join calendar on trade_date = as_of),
listed as (
    select investor_id, portfolio_id, max(as_of) as last_date
    from investor_portfolios left join nav_history using (investor_id, portfolio_id)
    group by all
)
select investor_id, portfolio_id, last_date, (day - last_date)::int as days_behind, count(ticker) as position_count
from listed left join holdings using (investor_id, portfolio_id), newest
where last_date is null or last_date < day
group by all
