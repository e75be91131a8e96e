-- uses: valid_ticks
select to_timestamp((epoch_us(sent_at) // 900000000 - back) * 900) as window_start,
    window_start + interval 1 hour as window_end,
    count(*) as message_count, count(reason) as invalid_count,
    coalesce(sum(strlen(payload)), 0)::bigint as payload_bytes
from (select *, unnest(range(4)) as back from checked_ticks)
group by window_start
