-- uses: violations
from violations
