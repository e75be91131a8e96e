select ticker,
    (select count(*) from ticks where ticker = seen.ticker) as quote_rows,
    (select count(*) from holdings where ticker = seen.ticker) as position_count,
    (
        select min(ticker) from instruments
        where upper(trim(ticker, ' ')) = upper(trim(seen.ticker, ' ')) having count(*) = 1
    ) as likely_ticker
from (select ticker from ticks union select ticker from holdings except select ticker from instruments) seen
where ticker is not null
