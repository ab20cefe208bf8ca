"""Job entry points: each function takes (spark, source_dir) and returns a DataFrame built
from the landed tables in that folder."""
