-- uses: closes, returns
select investor_id, portfolio_id, count(*) as observations,
    regr_slope(daily_change_pct, move) as beta, regr_intercept(daily_change_pct, move) as alpha
from nav_history
join (select trade_date as as_of, 100 * avg(log_return) as move from returns group by all) using (as_of)
where daily_change_pct is not null
group by all
having count(*) >= 30 and count(distinct move) > 1
