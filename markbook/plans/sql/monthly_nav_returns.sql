-- uses: month_ends
select investor_id, portfolio_id, month_start, last_date, closing_nav,
    if(prior > 0, sign(closing_nav - prior) * 0.01
        * ((abs(closing_nav - prior) * 2000000 + prior * 100)::hugeint // (prior * 200)::hugeint),
        null)::decimal(18, 2) as month_return_pct,
    if(december > 0, sign(closing_nav - december) * 0.01
        * ((abs(closing_nav - december) * 2000000 + december * 100)::hugeint // (december * 200)::hugeint),
        null)::decimal(18, 2) as ytd_return_pct
from month_ends
left join (
    select investor_id, portfolio_id, (month_start + interval 1 month)::date as month_start, closing_nav as prior
    from month_ends
) using (investor_id, portfolio_id, month_start)
left join (
    select investor_id, portfolio_id, make_date(year(month_start) + 1, unnest(range(1, 13)), 1) as month_start,
        closing_nav as december
    from month_ends where month(month_start) = 12
) using (investor_id, portfolio_id, month_start)
