-- uses: calendar, grid, closes
from grid anti join closes using (ticker, trade_date)
