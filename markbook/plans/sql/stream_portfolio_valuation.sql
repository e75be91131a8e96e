-- uses: valid_ticks, required, completions, emissions
from emissions
