"""Release events to outside analysts without telling who the players are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmetrics.session import materialize, sized_broadcast

PLACE = ["continent", "country", "region", "city"]
_BLOCK_BYTES = 64


def player_token(player: Column, secret: bytes) -> Column:
    """Keyed hash (HMAC with SHA-256) of a player id: nobody can work it out without the secret."""
    if not 16 <= len(secret) <= _BLOCK_BYTES:
        raise ValueError(f"the secret must have 16 to {_BLOCK_BYTES} bytes")
    padded = secret.ljust(_BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in padded)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(player, "UTF-8")), 256))), 256)


def shared_places(events: DataFrame, k: int) -> DataFrame:
    """``known``, a place as events have it, and ``place``, as finely as ``k`` players share it.

    Where fewer than ``k`` players share a place, its city is taken out, then
    its region, country and continent.  Places that still have fewer are missing.
    """
    seen = materialize(events.where("user_pseudo_id is not null").select(
        "user_pseudo_id", F.struct(*PLACE).alias("known")).distinct())
    places = seen.select("known", F.col("known").alias("place")).distinct()

    def few(places: DataFrame) -> DataFrame:
        players = seen.join(sized_broadcast(places), "known").groupBy(F.col("place").alias("_place")).agg(
            F.count_distinct("user_pseudo_id").alias("players"))
        return players.where(F.col("players") < k).select("_place")

    for column in reversed(PLACE):
        places = materialize(places)
        coarser = F.col("place").withField(column, F.lit(None).cast("string"))
        places = places.join(few(places), F.col("place") == F.col("_place"), "left").select(
            "known", F.when(F.col("_place").isNull(), F.col("place")).otherwise(coarser).alias("place"))
    places = materialize(places)
    return materialize(places.join(few(places), F.col("place") == F.col("_place"), "left_anti"))


def share_events(events: DataFrame, path: str, secret: bytes, k: int = 20) -> DataFrame:
    """Write the events that can be released as a table of their own at ``path``, and read it back.

    Each row has the player's token, date, name and platform of the event, and
    a place that at least ``k`` players share.  The same secret gives the same
    tokens; it must not be released.
    """
    named = events.where("user_pseudo_id is not null").withColumn("known", F.struct(*PLACE))
    named.join(sized_broadcast(shared_places(events, k)), "known").select(
        player_token(F.col("user_pseudo_id"), secret).alias("player_token"),
        "event_date", "event_name", "event_platform", "place.*",
    ).write.parquet(path)
    return events.sparkSession.read.parquet(path)
