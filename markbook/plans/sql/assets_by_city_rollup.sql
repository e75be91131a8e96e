-- uses: month_ends
select month_start, case grouping(city, cumulative) when 0 then 'detail' when 1 then 'city' else 'total' end as grain,
    city, cumulative, count(*) as portfolio_count, sum(closing_nav * coalesce(share_count, 1000)) as total_assets
from month_ends
left join portfolio_shares using (investor_id, portfolio_id)
left join investors using (investor_id)
left join portfolios using (portfolio_id)
group by month_start, rollup (city, cumulative)
