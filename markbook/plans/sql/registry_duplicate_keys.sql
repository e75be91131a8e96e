select entity, investor_id, portfolio_id, count(*) as row_count, count(distinct content) as variant_count,
    min(seq) as first_seq, max(seq) as last_seq
from (
    select seq, entity, investor_id, null as portfolio_id, json_array(entity_name, city) as content
    from registry_updates where entity = 'investor' and investor_id is not null
    union all
    select seq, entity, null, portfolio_id, json_array(entity_name, cumulative)
    from registry_updates where entity = 'portfolio' and portfolio_id is not null
    union all
    select seq, entity, investor_id, portfolio_id, json_array()
    from registry_updates where entity = 'ownership' and investor_id is not null and portfolio_id is not null
)
group by all
having count(*) > 1
