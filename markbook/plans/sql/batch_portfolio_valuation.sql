-- uses: closes, required, valuations
from valuations
