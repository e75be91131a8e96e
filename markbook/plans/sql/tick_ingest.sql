-- uses: valid_ticks
from valid_ticks
