-- uses: checked_valuations, nav_rows
with entries as (
    from nav_rows union all by name from nav_history semi join nav_rows using (investor_id, portfolio_id, as_of)
),
versions as (
    select *, [nav_per_share, daily_change, daily_change_pct]::varchar as measures
    from entries
    qualify measures is distinct from
        lag(measures) over (partition by investor_id, portfolio_id, as_of order by seq nulls first)
)
select investor_id, portfolio_id, as_of, (row_number() over by_seq)::int as version_number,
    nav_per_share, daily_change, daily_change_pct, seq as from_seq, lead(seq) over by_seq as to_seq
from versions
window by_seq as (partition by investor_id, portfolio_id, as_of order by seq nulls first)
