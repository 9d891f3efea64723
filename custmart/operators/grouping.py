"""Groups of members that are linked through something they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custmart.config import work_root


def linked_groups(df: DataFrame, member: str, shared: str, name: str) -> DataFrame:
    """Each distinct ``member`` with the lowest member it is linked to, itself included, as ``name``.

    Members are linked if rows name them with the same ``shared`` value, or
    through any number of others. Each round takes the lowest label among all
    that share a value, then the label which that one had, so labels travel
    twice as far each time and long chains take few rounds. Rounds end when no
    label changes. A null ``shared`` links nobody.
    """
    work_root(df.sparkSession)
    links = df.select(member, shared).distinct().checkpoint()
    labels = links.select(member, F.col(member).alias(name)).distinct()
    changed = True
    while changed:
        lowest = links.join(labels, member).groupBy(shared).agg(F.min(name).alias("near"))
        near = links.join(lowest, shared).groupBy(member).agg(F.min("near").alias("near"))
        further = labels.select(F.col(member).alias("near"), F.col(name).alias("far"))
        moved = (labels.join(near, member, "left").join(further, "near", "left")
                 .select(member, F.col(name).alias("before"), F.least(name, "near", "far").alias(name))).checkpoint()
        changed = not moved.where(F.col("before") != F.col(name)).isEmpty()
        labels = moved.select(member, name)
    return labels
