"""Each location's most unusual stretch of posts, given how busy all locations were at that time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiwatch.functions.scans import running_aggregate

DAY_MINUTES = 1440


def unusual_stretches(counts: DataFrame, longest: int = 60, least: int = 10) -> DataFrame:
    """``location, start_ts, end_ts, posts, expected, score``, from ``location, minute, posts`` (minutes since the epoch).

    A stretch has up to ``longest`` whole minutes and at least ``least`` posts. Its expected posts are the location's share of
    all posts, and its score is the log-likelihood ratio of the posts inside and outside. Ties go to the shortest stretch,
    then the earliest. Locations that never exceed their share have no row.

    The best stretch begins and ends with a minute in which the location has posts, as quiet minutes at its ends only raise
    what is expected. So each such minute is paired with at most ``longest`` earlier ones. ``counts`` is read several times."""
    everyone = counts.groupBy("minute").agg(F.sum("posts").alias("all_posts"))
    everyone = everyone.withColumn("day", F.floor(F.col("minute") / DAY_MINUTES))
    everyone = running_aggregate(everyone, [], ["minute"], "day", "all_posts", "all_upto")
    total = counts.agg(F.sum("posts")).first()[0] or 0

    own = Window.partitionBy("location")
    by_minute = own.orderBy("minute")
    starts = F.struct(
        F.col("minute").alias("start"),
        (F.col("upto") - F.col("posts")).alias("before"),
        (F.col("all_upto") - F.col("all_posts")).alias("all_before"),
    )
    ends = (
        counts.join(everyone.select("minute", "all_posts", "all_upto"), "minute")
        .withColumns({"upto": F.sum("posts").over(by_minute), "whole": F.sum("posts").over(own)})
        .withColumn("starts", F.collect_list(starts).over(by_minute.rangeBetween(1 - longest, 0)))
        .select("location", "minute", "upto", "all_upto", "whole", F.inline("starts"))
    )
    stretches = ends.select(
        "location",
        "start",
        (F.col("minute") + 1).alias("end"),
        "whole",
        (F.col("upto") - F.col("before")).alias("posts"),
        (F.col("all_upto") - F.col("all_before")).alias("all_posts"),
    ).where((F.col("posts") >= least) & (F.col("posts") * total > F.col("whole") * F.col("all_posts")))
    posts, expected, rest = F.col("posts"), F.col("expected"), F.col("whole") - F.col("posts")
    outside = F.when(rest > 0, rest * F.log(rest / (F.col("whole") - expected))).otherwise(0.0)
    scored = stretches.withColumn("expected", F.col("whole") * F.col("all_posts") / F.lit(float(total)))
    scored = scored.withColumn("score", posts * F.log(posts / expected) + outside)
    order = F.struct("score", F.col("start") - F.col("end"), -F.col("start"))
    best = scored.groupBy("location").agg(F.max_by(F.struct("start", "end", "posts", "expected", "score"), order).alias("best"))
    return best.select(
        "location",
        F.timestamp_seconds(F.col("best.start") * 60).alias("start_ts"),
        F.timestamp_seconds(F.col("best.end") * 60).alias("end_ts"),
        "best.posts",
        "best.expected",
        "best.score",
    )
