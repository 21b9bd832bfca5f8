"""Hotels that a guest may like next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innkeep.functions.sequence import BUCKET_WIDTH
from innkeep.schema import CANCELLED
from innkeep.session import checkpoint_root, scratch_path

Db = dict[str, DataFrame]

# Pairs of a guest and a known hotel in one task, which holds their lists.
PAIRS_IN_TASK = 250_000


def recommend_hotels(db: Db, before: str = "2025-07-01", most: int = 10) -> DataFrame:
    """client_id, rank and hotel_id: the ``most`` likeliest next hotels of every guest, best first.

    Only stays that begin before ``before``, with a status and not cancelled, are known. A guest's
    next hotel is taken to be drawn from all stays, or with the probability ``loyalty`` from those in
    a city that the guest has been to. Loyalty is learned from how much more often two hotels of one
    guest share a city than chance would have it. Hotels that the guest knows, or without rooms, are
    left out.

    Hotels are looked up by their position among all and in their city. A guest's best ``most`` are among
    the first ``most`` unknown of all and of each known city, so no guest is compared with all hotels, and
    only these few positions are ever listed.
    """
    spark = db["bookings"].sparkSession
    checkpoint_root(spark)
    hotels = db["hotels"].join(db["rooms"], "hotel_id", "left_semi").select("hotel_id", F.lower(F.trim("city")).alias("city"))
    rooms = db["rooms"].join(hotels, "hotel_id", "left_semi").select("room_id", "hotel_id")
    stays = db["bookings"].where((F.col("status") != CANCELLED) & (F.col("check_in_date") < F.lit(before).cast("date")))
    known = stays.select("client_id", "room_id").join(rooms, "room_id").select("client_id", "hotel_id").distinct().checkpoint()

    ranked = _stored(_ranked(hotels, known.groupBy("hotel_id").agg(F.count("*").alias("visits"))))
    lists = _unknown_positions(known, ranked, most)
    overall = ranked.where("place = ''").select("hotel_id", F.col("position").alias("of_all_position"), F.col("part").alias("of_all"))
    listed = lists.select("place", F.explode("positions").alias("position")).distinct()
    listed = _stored(ranked.join(listed, ["place", "position"]).join(overall, "hotel_id"))

    loyalty = _loyalty(lists, ranked).scalar()
    of_city = F.when(F.col("place") != "", F.col("n") / F.col("n_all") * F.col("part")).otherwise(0.0)
    found = lists.withColumn("position", F.explode("positions")).join(listed, ["place", "position"])
    found = found.withColumn("score", (1 - loyalty) * F.col("of_all") + loyalty * of_city)
    # The guest has ``most`` hotels up to last_position, so one that scores less than the last of them is out.
    last = listed.where("place = ''").select(F.col("position").alias("last_position"), ((1 - loyalty) * F.col("of_all")).alias("least"))
    found = found.join(last, "last_position", "left").where("least IS NULL OR score >= least")
    # A hotel that is listed twice has its whole score in the list of its city.
    scored = found.groupBy("client_id", "hotel_id").agg(F.max("score").alias("score"), F.min("of_all_position").alias("position"))
    best = Window.partitionBy("client_id").orderBy(F.desc("score"), "position")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select("client_id", "rank", "hotel_id")


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` written and read back, so that joins are planned by their real size."""
    path = scratch_path(rows.sparkSession, "recommend_hotels")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _unknown_positions(known: DataFrame, ranked: DataFrame, most: int) -> DataFrame:
    """For each guest, of all hotels and of each known city: n known ones, n_all of them anywhere, and the
    first ``most`` positions of others; last_position is the last one among all hotels. All rows of a guest
    are in one partition."""
    tasks = max(known.sparkSession.sparkContext.defaultParallelism, known.count() // PAIRS_IN_TASK + 1)
    places = known.join(ranked.select("hotel_id", "place", "position"), "hotel_id").repartition(tasks, "client_id")
    lists = places.groupBy("client_id", "place").agg(F.count("*").alias("n"), F.collect_list("position").alias("known"))
    first = F.array_except(F.sequence(F.lit(1).cast("bigint"), F.col("n") + most), "known")
    lists = lists.select("client_id", "place", "n", F.slice(first, 1, most).alias("positions"))
    guest = Window.partitionBy("client_id")
    last = F.max(F.when(F.col("place") == "", F.element_at("positions", -1))).over(guest)
    return lists.withColumns({"n_all": F.max("n").over(guest), "last_position": last})


def _place() -> Column:
    return F.concat(F.lit("in "), F.col("city"))


def _ranked(hotels: DataFrame, visits: DataFrame) -> DataFrame:
    """Each hotel's position by guests among all (place '') and in its city, ties by hotel_id, and
    its part of the guests there. Hotels of equal visits are numbered in ranges of ids, so that no
    task holds all hotels."""
    counted = hotels.join(visits, "hotel_id", "left").withColumn("visits", F.coalesce("visits", F.lit(0)))
    placed = counted.withColumn("place", F.explode(F.array_compact(F.array(F.lit(""), _place()))))
    placed = placed.withColumn("range", F.expr(f"hotel_id div {BUCKET_WIDTH}"))
    sizes = placed.groupBy("place", "visits", "range").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("place").orderBy(F.desc("visits"), "range").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum(F.col("visits") * F.col("rows")).over(Window.partitionBy("place"))
    sizes = sizes.select("place", "visits", "range", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"), total.alias("total"))
    inside = F.row_number().over(Window.partitionBy("place", "visits", "range").orderBy("hotel_id"))
    return placed.withColumn("inside", inside).join(sizes, ["place", "visits", "range"]).select(
        "place", "hotel_id", "visits", (F.col("before") + F.col("inside")).alias("position"),
        F.when(F.col("total") > 0, F.col("visits") / F.col("total")).otherwise(0.0).alias("part"),
    )


def _loyalty(lists: DataFrame, ranked: DataFrame) -> DataFrame:
    """One row: 0 if guests choose cities by chance, 1 if they never leave one."""
    n, own = F.col("n_all").cast("double"), F.col("n").cast("double")
    same = lists.where("place != '' AND n_all > 1").groupBy("client_id").agg(F.sum(own * (own - 1) / (n * (n - 1))).alias("same")).agg(F.avg("same").alias("same"))
    cities = ranked.where("place != '' AND visits > 0").groupBy("place").agg(F.sum("visits").cast("double").alias("n"))
    chance = cities.agg((F.sum(F.col("n") * F.col("n")) / (F.sum("n") * F.sum("n"))).alias("chance"))
    learned = F.when(F.col("chance") < 1, (F.col("same") - F.col("chance")) / (1 - F.col("chance")))
    return same.crossJoin(chance).select(F.greatest(F.lit(0.0), F.coalesce(learned, F.lit(0.0))))
