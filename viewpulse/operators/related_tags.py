"""The tags that most often stand beside a tag on a video.

A video's tags are listed the most frequent first, so two tags always come in the same
order. They are counted together once, for both of them. Most pairs can't be among the first
``k`` of both tags. Two facts leave them out without changing the result:

- Two tags are together on at most as many videos as the rarer one is on. So once ``k``
  partners of a tag are known to reach a number, rarer tags than that needn't be ranked.
  The number comes from a first count, of pairs with each video's most frequent tags.
- A tag that is on one video only is together with each other tag there once. Of these,
  only the first ``k`` by name can matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.columns import tag_tokens
from viewpulse.operators.joins import join_by_frequency
from viewpulse.operators.ranking import top_k_per_group
from viewpulse.session import run_folder


def video_tokens(video_tags: DataFrame) -> DataFrame:
    """Each video's distinct tag tokens over all its rows, whatever their category. One
    task has all tokens of a video, so they are one row when they are next shuffled."""
    rows = video_tags.where(F.col("videoId").isNotNull())
    tokens = rows.select("videoId", F.explode(tag_tokens("tags")).alias("tag"))
    return tokens.groupBy("videoId").agg(F.collect_set("tag").alias("tags")).select("videoId", F.explode("tags").alias("tag"))


def _per_video(tokens: DataFrame, *fields: str | Column) -> DataFrame:
    """A video's tokens as one list, the most frequent first. It holds one video's own
    tags, which the service limits to a few hundred characters for each upload."""
    token = F.struct((-F.col("videos")).alias("order"), "tag", "videos", *fields)
    return tokens.groupBy("videoId").agg(F.sort_array(F.collect_list(token)).alias("tokens"))


def _later(tokens: str) -> Column:
    """The tokens that follow the one at ``place`` in the video's list."""
    return F.slice(tokens, F.col("place") + 2, F.size(tokens))


def partner_bounds(tokens: DataFrame, k: int) -> DataFrame:
    """``tag`` and ``least``: a number of videos that at least ``k`` partners of the tag
    reach. ``tokens`` has ``videoId``, ``tag`` and ``videos``, the number of the tag's videos."""
    lists = _per_video(tokens.where("videos > 1")).select(F.col("tokens.tag").alias("tags"))
    heads = lists.select(F.posexplode(F.slice("tags", 1, k + 1)).alias("place", "head"), "tags")
    pairs = heads.select("head", F.explode(_later("tags")).alias("tag"))
    together = pairs.groupBy("head", "tag").agg(F.count("*").alias("together")).where("together > 1")
    ways = F.array(F.struct("tag", "head"), F.struct(F.col("head").alias("tag"), F.col("tag").alias("head")))
    counts = together.select("together", F.inline(ways))
    first = top_k_per_group(counts, ["tag"], [F.desc("together"), F.asc("head")], k, "place")
    return first.where(F.col("place") == k).select("tag", F.col("together").alias("least"))


def related(video_tags: DataFrame, k: int = 10) -> DataFrame:
    """Per tag the ``k`` tags that share most videos with it, ties by name.

    Returns ``tag``, ``rank``, ``related_tag``, ``videos`` (with both) and ``tag_videos``
    (with the tag). Rows without a videoId are left out; repeated rows and tags change
    nothing. A tag that is always alone gives no row.
    """
    spark = video_tags.sparkSession
    folder = run_folder(spark, "related_tags")
    video_tokens(video_tags).write.parquet(f"{folder}/tokens")
    tokens = spark.read.parquet(f"{folder}/tokens")
    frequency = tokens.groupBy("tag").agg(F.count("*").alias("videos"))
    join_by_frequency(tokens, frequency, "tag", "videos").write.parquet(f"{folder}/counted")
    counted = spark.read.parquet(f"{folder}/counted")

    frequency = counted.select("tag", "videos").distinct()
    bounds = frequency.join(partner_bounds(counted, k), "tag")
    bounded = join_by_frequency(counted.drop("videos"), frequency.join(bounds.drop("videos"), "tag", "left"), "tag", "videos")
    lists = _per_video(bounded.fillna(0, ["least"]), "least")
    often = F.size(F.filter("tokens", lambda t: t["videos"] > 1))
    places = lists.select(F.posexplode("tokens").alias("place", "token"), "tokens", often.alias("often"))
    # of tags that are on this video only, the first k are partners of all that follow
    pairs = places.where(F.col("place") < F.col("often") + k).select("token", F.explode(_later("tokens")).alias("rarer"))
    ranked = F.col("rarer.videos") >= F.col("token.least")
    pairs = pairs.select("token.tag", F.col("rarer.tag").alias("rarer"), ranked.alias("ranked"))
    together = pairs.groupBy("tag", "rarer", "ranked").agg(F.count("*").alias("videos"))
    backward = F.struct(F.col("rarer").alias("tag"), F.col("tag").alias("related_tag"))
    forward = F.struct("tag", F.col("rarer").alias("related_tag"))
    counts = together.select("videos", F.inline(F.when(F.col("ranked"), F.array(backward, forward)).otherwise(F.array(backward))))
    first = top_k_per_group(counts, ["tag"], [F.desc("videos"), F.asc("related_tag")], k, "rank")
    first = first.join(frequency.withColumnRenamed("videos", "tag_videos"), "tag")
    return first.select("tag", "rank", "related_tag", "videos", "tag_videos")
