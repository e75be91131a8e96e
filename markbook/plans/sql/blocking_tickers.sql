-- uses: calendar, trading_closes, required, investor_days
select ticker, count(*) as blocked_investor_days,
    count(*) filter (priced_count = required_count - 1) as sole_cause_days,
    count(distinct investor_id) as investor_count, min(trade_date) as first_date, max(trade_date) as last_date
from investor_days
join required using (investor_id, required_count)
anti join closes using (ticker, trade_date)
group by ticker
