"""Match rules that decide whether a flag value closes the gate.

Note that ``ACTIVE`` means the hold is active, so the gate is closed.
Every rule maps a flag column to a non-null boolean.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, translate

ACTIVE = "ACTIVE"
INACTIVE = "INACTIVE"

MatchRule = Callable[[Column], Column]


def coalesce_inactive(flag: Column) -> Column:
    """Default a null (unset or deleted) flag to ``INACTIVE``."""
    return coalesce(flag, lit(INACTIVE))


def contains(flag: Column) -> Column:
    """Close the gate unless the flag is null or contains ``INACTIVE`` (the default rule)."""
    return ~coalesce_inactive(flag).contains(INACTIVE)


def exact_active(flag: Column) -> Column:
    """Close the gate only if the flag is exactly ``ACTIVE``."""
    return flag.eqNullSafe(ACTIVE)


def ignore_case(flag: Column) -> Column:
    """Close the gate on ``ACTIVE`` in any ASCII case; ``upper`` would also match a dotless i."""
    return translate(flag, ACTIVE.lower(), ACTIVE).eqNullSafe(ACTIVE)


def exact_inactive(flag: Column) -> Column:
    """Close the gate unless the flag is exactly ``INACTIVE``; a null flag also closes it."""
    return ~flag.eqNullSafe(INACTIVE)


MATCH_RULES: dict[str, MatchRule] = {
    rule.__name__: rule
    for rule in (contains, exact_active, ignore_case, exact_inactive)
}
