-- uses: requests
select request_id, row_number() over (partition by request_id order by as_of)::int as line_number, nav_history.*
from requests join nav_history using (investor_id, portfolio_id)
where as_of between period_start and period_end
