with recursive links as (
    select 'investor' as node_type, investor_id as node_id, 'ticker' as other_type, ticker as other_id
    from holdings where quantity != 0
    union
    select 'ticker', ticker, 'investor', investor_id from holdings where quantity != 0
),
nodes as (select node_type, node_id, count(*) as neighbour_count from links group by all),
scores as (
    select 0 as step, *, 1 / (select count(*) from nodes) as score from nodes
    union all
    select step + 1, other_type, other_id, count(*),
        0.15 / (select count(*) from nodes) + 0.85 * sum(score / neighbour_count)
    from scores join links using (node_type, node_id)
    where step < 20
    group by step, other_type, other_id
)
select * exclude (step) from scores where step = 20
