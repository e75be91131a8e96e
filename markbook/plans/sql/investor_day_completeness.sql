-- uses: closes, required, investor_days
select *, required_count = priced_count as is_complete from investor_days
