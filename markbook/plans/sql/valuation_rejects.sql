-- uses: checked_valuations, nav_rows
select seq, refusal as reason, payload from checked_nav where refusal is not null
