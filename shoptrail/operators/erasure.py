"""Which raw lines name a user who asked to be forgotten."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.cleaning import parse_lines
from shoptrail.operators.relational import small_side
from shoptrail.session import materialize


def plain_user(user_id: Column) -> Column:
    """A user id in lower case, without white space around it."""
    return F.lower(F.btrim(user_id, F.lit(" \t\n\r\x0b\x0c")))


def requested_users(users: DataFrame) -> DataFrame:
    """The distinct ids of ``users`` (user_id) as ``_user``, sent to every task if they are few."""
    return small_side(users.select(plain_user(F.col("user_id")).alias("_user")).filter("_user is not null").distinct())


def mark_lines_of(lines: DataFrame, users: DataFrame) -> DataFrame:
    """``lines`` with ``erased``: whether the line belongs to one of ``users`` (user_id).

    A strict JSON record belongs to its user_id, whether or not it became a
    clean row. A malformed line has no fields, so it belongs to every user
    whose id is the whole text between two neighbouring quote characters.
    Digests of such lines are stored first, so marking doesn't wait for
    another pass over all lines, and none of their text is kept.
    """
    wanted = requested_users(users)
    parsed = parse_lines(lines.select(*lines.columns), "line")
    key = F.when(F.col("malformed"), F.sha2("line", 256)).otherwise(plain_user(F.col("user_id")))
    keyed = parsed.select(*[F.col(c) for c in lines.columns], F.col("malformed").alias("_malformed"), key.alias("_key"))
    parts = F.split("line", "['\"]", -1)
    quoted = keyed.filter("_malformed").select("_key", F.explode(F.slice(parts, 2, F.greatest(F.size(parts) - 2, F.lit(0)))).alias("_part"))
    broken = quoted.join(wanted, plain_user(F.col("_part")) == F.col("_user"), "left_semi").select("_key").distinct()
    gone = wanted.select(F.lit(False).alias("_broken"), F.col("_user").alias("_gone")).unionByName(
        materialize(broken, "malformed_lines").select(F.lit(True).alias("_broken"), F.col("_key").alias("_gone"))
    )
    marked = keyed.join(small_side(gone), (F.col("_malformed") == F.col("_broken")) & (F.col("_key") == F.col("_gone")), "left")
    return marked.select(*[F.col(c) for c in lines.columns], F.col("_gone").isNotNull().alias("erased"))
