-- uses: closes
select investor_id, portfolio_id, ticker, trade_date, quantity, price,
    (quantity * price)::decimal(18, 2) as position_value
from holdings join closes using (ticker)
