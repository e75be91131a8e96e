-- uses: valid_ticks
with gaps as (
    select *, epoch_us(sent_at) - epoch_us(lag(sent_at) over (partition by exchange_id order by sent_at)) as gap
    from valid_ticks where exchange_id is not null
),
sessions as (
    select *, count(*) filter (gap > 1800000000) over (partition by exchange_id order by sent_at) as session
    from gaps
)
select exchange_id, min(sent_at) as first_sent_at, max(sent_at) as last_sent_at, count(*) as message_count
from sessions
group by exchange_id, session
