published_quotes as (
    select distinct * from ticks semi join calendar using (trade_date)
    where ticker is not null and price is not null
)
