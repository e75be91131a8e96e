-- uses: calendar, grid
from grid
