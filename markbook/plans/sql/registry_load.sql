-- uses: violations
with accepted as (from registry_updates anti join violations using (seq)),
all_investors as (
    from (
        select investor_id, entity_name, city, seq from accepted where entity = 'investor'
        union all select *, null from investors
    )
    qualify row_number() over (partition by investor_id order by seq desc nulls last) = 1
),
all_portfolios as (
    from (
        select portfolio_id, entity_name, cumulative, seq from accepted where entity = 'portfolio'
        union all select *, null from portfolios
    )
    qualify row_number() over (partition by portfolio_id order by seq desc nulls last) = 1
),
all_ownership as (
    select investor_id, portfolio_id
    from accepted semi join all_investors using (investor_id) semi join all_portfolios using (portfolio_id)
    where entity = 'ownership'
    union from investor_portfolios
)
select entity, investor_id, portfolio_id, entity_name, city, cumulative
from (
    select 'investor' as entity, * from all_investors
    union all by name select 'portfolio' as entity, * from all_portfolios
    union all by name select 'ownership' as entity, * from all_ownership
)
