"""User id helpers. Ids stay strings, so ``007`` differs from ``7`` and long ids never overflow."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.text import ColumnOrName

AUTHENTICATED = "Authenticated"
UNAUTHENTICATED = "Unauthenticated"


def user_id(raw_id: ColumnOrName = "ha_user_id") -> Column:
    """Extract the first sequence of Unicode decimal digits, or null if there is none."""
    return F.regexp_substr(raw_id, F.lit(r"\p{Nd}+"))


def is_placeholder(user_col: ColumnOrName) -> Column:
    """Return true for all-zero ids, which are shared by unrelated visitors."""
    return F.regexp_like(user_col, F.lit(r"\A0+\z"))


def is_authenticated(user_col: ColumnOrName = "ha_user_id") -> Column:
    """Return true if the id starts with a non-zero number in ASCII digits; false for null."""
    return F.coalesce(F.regexp_like(user_col, F.lit(r"\A0*[1-9]")), F.lit(False))


def user_type(user_col: ColumnOrName = "ha_user_id") -> Column:
    """Label the id as authenticated or unauthenticated for reporting."""
    return F.when(is_authenticated(user_col), AUTHENTICATED).otherwise(UNAUTHENTICATED)


def user_observation(time_col: str, user_col: str) -> Column:
    """Build a ``(time, user_id)`` struct, or null if either field is null.

    A visitor's min and max observations give its first and latest user. The id breaks timestamp
    ties, so the result does not depend on row order.
    """
    observation = F.struct(
        F.col(time_col).alias("time"), F.col(user_col).alias("user_id")
    )
    return F.when(F.isnotnull(user_col) & F.isnotnull(time_col), observation)
