-- uses: valid_ticks, required
select investor_id, trade_date, count(*) as tick_count, min(seq) as first_seq, max(seq) as last_seq
from valid_ticks join required using (ticker)
group by all
