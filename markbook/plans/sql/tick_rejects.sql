-- uses: valid_ticks
select seq, reason, payload from checked_ticks where reason is not null
