-- uses: valid_ticks, required, completions, emissions, feed_closes, valuations
select investor_id, portfolio_id, as_of, live.total_value as stream_value, batch.total_value as batch_value,
    live.daily_change as stream_change, batch.daily_change as batch_change
from (from emissions qualify seq = max(seq) over (partition by investor_id, portfolio_id, as_of)) live
join valuations batch using (investor_id, portfolio_id, as_of)
where stream_value != batch_value or stream_change != batch_change
