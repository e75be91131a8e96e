-- uses: valid_ticks
select a.seq as seq_a, b.seq as seq_b, ticker, trade_date, a.exchange_id as exchange_a,
    b.exchange_id as exchange_b, (b.price - a.price)::decimal(18, 2) as spread
from valid_ticks a join valid_ticks b using (ticker, trade_date)
where a.exchange_id < b.exchange_id and abs(epoch_us(a.sent_at) - epoch_us(b.sent_at)) <= 600000000
