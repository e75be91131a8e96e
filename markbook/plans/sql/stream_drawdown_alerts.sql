-- uses: checked_valuations
with unskipped as (
    from checked_valuations where reason is null
    qualify as_of = max(as_of) over (partition by investor_id, portfolio_id order by seq)
),
peaks as (
    select seq, investor_id, portfolio_id, as_of, total_value,
        max(total_value) over (partition by investor_id, portfolio_id order by seq) as peak_value
    from unskipped
)
from peaks
where peak_value > 0 and total_value::decimal(38, 2) * 100 <= peak_value::decimal(38, 2) * 95
qualify seq = min(seq) over (partition by investor_id, portfolio_id, peak_value)
