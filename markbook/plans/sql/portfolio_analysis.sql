-- uses: analysis
from analysis
