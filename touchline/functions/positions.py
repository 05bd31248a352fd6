"""Column expressions for parsing a player's comma-separated list of positions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tags are separated by a comma followed by optional ASCII whitespace.
TAG_SEPARATOR = r",\s*"


def position_tags(positions_col: str = "player_positions") -> Column:
    """Return the distinct, non-empty tags in their original order, or an empty array for null.

    Tags are not normalised: 'lw' and 'LW ' are both distinct from 'LW'.
    """
    tags = F.split(F.coalesce(positions_col, F.lit("")), TAG_SEPARATOR)
    return F.array_distinct(F.array_remove(tags, ""))
