-- uses: checked_valuations, nav_rows
from merged_nav
