checked_nav as (
    select seq, payload, investor_id, portfolio_id, as_of,
        coalesce(share_count, 1000) as shares, share_count is null as default_shares,
        try_cast(sign(total_value) * sign(shares) * 0.01
            * (((abs(total_value)::decimal(38, 2) * 200)::hugeint + abs(shares)) // nullif(2 * abs(shares), 0))
            as decimal(10, 2)) as nav_per_share,
        try_cast(sign(daily_change) * sign(shares) * 0.01
            * (((abs(daily_change)::decimal(38, 2) * 200)::hugeint + abs(shares)) // nullif(2 * abs(shares), 0))
            as decimal(10, 2)) as daily_change_per_share,
        case
            when reason != 'overflow' then reason
            when shares = 0 then 'zero_shares'
            when nav_per_share is null or greatest(abs(daily_change), abs(daily_change_pct)) >= 100000000
                then 'overflow'
            else reason
        end as refusal,
        try_cast(daily_change as decimal(10, 2)) as daily_change,
        try_cast(daily_change_pct as decimal(10, 2)) as daily_change_pct
    from checked_valuations left join portfolio_shares using (investor_id, portfolio_id)
),
nav_rows as (
    select investor_id, portfolio_id, as_of, seq, nav_per_share, daily_change, daily_change_pct
    from checked_nav where refusal is null
),
latest_nav as (
    from nav_rows qualify seq = max(seq) over (partition by investor_id, portfolio_id, as_of)
),
merged_nav as (
    select * exclude (seq) from latest_nav
    union all by name
    from nav_history anti join latest_nav using (investor_id, portfolio_id, as_of)
)
