-- uses: calendar
select distinct *, if(isodow(trade_date) > 5, 'weekend', 'holiday') as reason
from ticks anti join calendar using (trade_date)
where trade_date is not null
