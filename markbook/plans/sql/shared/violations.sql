needed(entity, column_name, max_length) as (
    values ('investor', 'investor_id', 10), ('investor', 'entity_name', 100), ('investor', 'city', 100),
        ('portfolio', 'portfolio_id', 10), ('portfolio', 'entity_name', 100), ('portfolio', 'cumulative', null),
        ('ownership', 'investor_id', 10), ('ownership', 'portfolio_id', 10)
),
violations as (
    select seq, coalesce(column_name, 'entity') as column_name,
        case when column_name is null then 'unknown_entity' when text is null then 'null_value'
            else 'too_long' end as violation,
        length(text)::int as text_length
    from (
        select seq, column_name, max_length, to_json(u) ->> column_name as text
        from registry_updates u left join needed using (entity)
    )
    where text is null or length(text) > max_length
)
