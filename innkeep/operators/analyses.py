"""Analyses behind the three hypotheses (stars and rating, price and cancellation, season)
and further business summaries.

Booking facts are bookings joined to their room and the room's hotel; review facts are reviews
joined to their hotel. Distribution statistics are computed from frequency tables
(one row per class and value with its count), so a class holding a large share of the rows
costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.functions.intervals import occupied_runs, with_months, with_nights
from innkeep.functions.numeric import mean, round_fraction
from innkeep.operators.lookups import blocking
from innkeep.operators.reports import bookings_per_hotel, hotel_review_stats
from innkeep.schema import CANCELLED, CONFIRMED

Db = dict[str, DataFrame]

BOOKING_COLUMNS = ("booking_id", "client_id", "room_id", "check_in_date", "check_out_date", "total_price", "status")


def booking_facts(db: Db) -> DataFrame:
    """Each booking of an existing room of an existing hotel, with stars, room type and price."""
    # Rooms meet hotels first (dimension-sized), so the bookings cross a single join.
    rooms = db["rooms"].select("room_id", "hotel_id", "room_type", F.col("price").alias("room_price"))
    rooms = rooms.join(db["hotels"].select("hotel_id", "stars"), "hotel_id")
    return db["bookings"].join(rooms, "room_id").select(*BOOKING_COLUMNS, "stars", "room_type", "room_price")


def review_facts(db: Db) -> DataFrame:
    """Each review of an existing hotel with the hotel's stars and city."""
    return db["reviews"].join(db["hotels"].select("hotel_id", "stars", "city"), "hotel_id").select(
        "rating", "stars", "city"
    )


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Box-plot statistics of rating per non-NULL star class, from review facts.

    Quartiles interpolate linearly at p·(n−1). Whiskers reach the furthest ratings within
    1.5 × IQR of the box, and never end inside it; outliers are the distinct ratings beyond."""
    freq = (
        reviews.filter(F.col("stars").isNotNull())
        .groupBy("stars", "rating")
        .agg(F.count(F.lit(1)).alias("k"))
    )
    return box_plot_stats(freq)


def rating_frequencies_by_hotel(db: Db) -> DataFrame:
    """(stars, rating, k) frequencies of reviews of known hotels with stars, counted per
    (hotel, rating) before the hotels join, so the join sees one row per hotel and rating."""
    per_hotel = db["reviews"].groupBy("hotel_id", "rating").agg(F.count(F.lit(1)).alias("k"))
    hotels = db["hotels"].filter(F.col("stars").isNotNull()).select("hotel_id", "stars")
    return per_hotel.join(hotels, "hotel_id").groupBy("stars", "rating").agg(F.sum("k").alias("k"))


def box_plot_stats(freq: DataFrame) -> DataFrame:
    """Box-plot statistics per star class from (stars, rating, k) frequencies."""
    stats = freq.groupBy("stars").agg(
        F.sum("k").cast("long").alias("n"),
        F.percentile(F.col("rating"), [0.25, 0.5, 0.75], F.col("k")).alias("_q"),
    )
    stats = stats.select(
        "stars",
        "n",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    low_fence = F.col("q1") - 1.5 * iqr
    high_fence = F.col("q3") + 1.5 * iqr
    joined = freq.join(stats, "stars")
    whiskers = joined.groupBy("stars", "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("rating") >= low_fence, F.col("rating"))).alias("_lo"),
        F.max(F.when(F.col("rating") <= high_fence, F.col("rating"))).alias("_hi"),
    )
    whiskers = whiskers.select(
        "stars",
        "n",
        "q1",
        "median",
        "q3",
        F.least(F.col("_lo").cast("double"), F.col("q1")).alias("whisker_low"),
        F.greatest(F.col("_hi").cast("double"), F.col("q3")).alias("whisker_high"),
    )
    outliers = (
        freq.join(whiskers.select("stars", "whisker_low", "whisker_high"), "stars")
        .groupBy("stars")
        .agg(
            F.array_sort(
                F.collect_set(
                    F.when(
                        (F.col("rating") < F.col("whisker_low")) | (F.col("rating") > F.col("whisker_high")),
                        F.col("rating"),
                    )
                )
            ).alias("outliers")
        )
    )
    return whiskers.join(outliers, "stars").select(
        F.col("stars").cast("int"),
        "n",
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        F.col("outliers").cast("array<int>"),
    )


def price_counts(facts: DataFrame) -> DataFrame:
    """(room_price, _n rows, _c cancelled rows) from booking facts."""
    return facts.groupBy("room_price").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("status") == F.lit(CANCELLED)).alias("_c"),
    )


def price_counts_by_room(db: Db) -> DataFrame:
    """The same per-price counts computed room-first: bookings are counted per room (a map-side
    combine), so only one row per room meets the rooms and hotels joins."""
    per_room = db["bookings"].groupBy("room_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("status") == F.lit(CANCELLED)).alias("_c"),
    )
    rooms = db["rooms"].select("room_id", "hotel_id", F.col("price").alias("room_price"))
    known = per_room.join(rooms, "room_id").join(db["hotels"].select("hotel_id"), "hotel_id")
    return known.groupBy("room_price").agg(F.sum("_n").alias("_n"), F.sum("_c").alias("_c"))


def cancellations_by_price(spark: SparkSession, facts: DataFrame, bins: int = 5) -> DataFrame:
    """Cancellation bands (see ``cancellation_bands``) of booking facts."""
    return cancellation_bands(spark, price_counts(facts), bins)


def _shown(edge: str) -> Column:
    """An edge in whole roubles. It is rounded to 3 decimals first, and to 4 where bands are too narrow for 3."""
    narrow = F.col("high") - F.col("low") < 0.001
    return F.when(narrow, F.round(edge, 4)).otherwise(F.round(edge, 3)).cast("long").cast("string")


def cancellation_bands(spark: SparkSession, per_price: DataFrame, bins: int = 5) -> DataFrame:
    """Cancellation share per equal-width, right-closed band of nightly room price.

    With m, M the price range of the facts and R = M − m, a price p falls in band
    max(1, ceil(bins·(p − m) / R)), computed exactly on integers. Band 1 starts at m − 0.001·R.
    When R = 0 the edges spread ±0.1% around m and every row falls in the middle band.
    Empty bands are kept with count 0 and a NULL share."""
    # ``per_price`` has one row per distinct price (room_price, _n rows, _c cancelled rows): the
    # range and the bands are computed over that small table.
    rng = per_price.agg(F.struct(F.min("room_price").alias("lo"), F.max("room_price").alias("hi"))).scalar()
    lo, hi = rng["lo"], rng["hi"]
    width = hi - lo
    # Whole-number division: a decimal quotient is rounded to six places before it could be
    # rounded up, which moves prices just above an edge of a wide range one band down.
    above = F.lit(bins).cast("bigint") * (F.col("room_price").cast("bigint") - lo.cast("bigint"))
    range_ = hi.cast("bigint") - lo.cast("bigint")
    rounded_up = F.call_function("div", above + range_ - 1, F.nullif(range_, F.lit(0).cast("bigint")))
    band = F.when(width == 0, F.lit((bins + 1) // 2)).otherwise(F.greatest(F.lit(1), rounded_up))
    counts = per_price.groupBy(band.cast("int").alias("band")).agg(
        F.sum("_n").alias("bookings_count"),
        F.sum("_c").alias("_cancelled"),
    )
    # Edges follow an evenly spaced grid from the lowest to the highest price, the last edge
    # being the highest price itself; the first is widened by 0.1% of the range.
    lo_d, hi_d = lo.cast("double"), hi.cast("double")
    pad = F.when(lo_d == 0, F.lit(0.001)).otherwise(F.abs(lo_d) * 0.001)
    start = F.when(width == 0, lo_d - pad).otherwise(lo_d)
    stop = F.when(width == 0, lo_d + pad).otherwise(hi_d)
    step = (stop - start) / F.lit(float(bins))
    k = F.col("band")
    low = F.when((k == 1) & (width != 0), start - (stop - start) * 0.001).otherwise(start + (k - 1) * step)
    high = F.when(k == bins, stop).otherwise(start + k * step)
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("band"))
    out = grid.join(counts, "band", "left").select(
        "band",
        low.alias("low"),
        high.alias("high"),
        F.coalesce(F.col("bookings_count"), F.lit(0)).cast("long").alias("bookings_count"),
        F.col("_cancelled"),
    )
    return out.select(
        "band",
        "low",
        "high",
        F.concat(_shown("low"), F.lit("-"), _shown("high"), F.lit(" руб.")).alias("label"),
        "bookings_count",
        F.when(F.col("bookings_count") > 0, F.col("_cancelled") / F.col("bookings_count") * 100.0).alias(
            "cancellation_pct"
        ),
    )


def monthly_seasonality(facts: DataFrame) -> DataFrame:
    """Confirmed bookings per calendar month of check-in (1–12), years pooled."""
    return (
        facts.filter(F.col("status") == F.lit(CONFIRMED))
        .groupBy(F.month("check_in_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("bookings_count"))
    )


def approx_price_quartiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per star class: exact row count and approximate total-price quartiles, each an actual
    value with rank error at most n / accuracy."""
    q = F.percentile_approx("total_price", [0.25, 0.5, 0.75], accuracy)
    return facts.groupBy("stars").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "stars",
        "n",
        F.col("_q")[0].cast("int").alias("q1"),
        F.col("_q")[1].cast("int").alias("median"),
        F.col("_q")[2].cast("int").alias("q3"),
    )


def approx_distinct_guests_by_month(bookings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per check-in year-month: exact booking count and a HyperLogLog++ estimate of distinct
    guests (relative standard deviation ``rsd``)."""
    return bookings.groupBy(F.date_format("check_in_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("bookings_count"),
        F.approx_count_distinct("client_id", rsd).alias("distinct_guests"),
    )


def cancellation_price_trend(facts: DataFrame) -> DataFrame:
    """The least-squares trend (see ``trend_from_counts``) of booking facts."""
    return trend_from_counts(price_counts(facts))


def trend_from_counts(per_price: DataFrame) -> DataFrame:
    """Ordinary least-squares line of cancelled (1/0) against nightly room price, and the
    Pearson correlation. With constant prices the slope is NULL and the intercept is the
    cancellation share; r is NULL when either variable is constant.

    ``per_price`` has one row per price (room_price, _n rows, _c cancelled rows), which
    determines every moment. Sums are exact integers, so n·Σxy − Σx·Σy and n·Σx² − (Σx)² carry no rounding
    before the final divisions."""
    wide = "decimal(38,0)"
    x = F.col("room_price").cast(wide)
    sums = per_price.agg(
        F.sum(F.col("_n").cast(wide)).alias("n"),
        F.sum(x * F.col("_n").cast(wide)).alias("sx"),
        F.sum(F.col("_c").cast(wide)).alias("sy"),
        F.sum(x * F.col("_c").cast(wide)).alias("sxy"),
        F.sum(x * x * F.col("_n").cast(wide)).alias("sxx"),
    )
    n, sx, sy, sxy, sxx = (F.col(c) for c in ("n", "sx", "sy", "sxy", "sxx"))
    cov = (n * sxy - sx * sy).cast("double")
    var_x = (n * sxx - sx * sx).cast("double")
    var_y = (n * sy - sy * sy).cast("double")  # y is 0 or 1, so Σy² = Σy
    slope = F.when(var_x > 0, cov / var_x)
    mean_x = sx.cast("double") / n.cast("double")
    mean_y = sy.cast("double") / n.cast("double")
    return sums.select(
        F.coalesce(n, F.lit(0)).cast("long").alias("n"),
        slope.alias("slope"),
        F.when(n > 0, F.when(slope.isNull(), mean_y).otherwise(mean_y - slope * mean_x)).alias("intercept"),
        F.when((var_x > 0) & (var_y > 0), cov / F.sqrt(var_x * var_y)).alias("r"),
    )


def daily_occupancy(db: Db) -> DataFrame:
    """Rooms occupied per hotel and night by blocking bookings, and the share of the hotel's
    rooms. A hotel's count only changes where a room's run of occupied days begins or ends, so these
    days are summed up in order, and nights are listed last."""
    runs = occupied_runs(db["bookings"].filter(blocking()), "room_id", "check_in_date", "check_out_date")
    rooms = db["rooms"]
    ends = F.array(
        F.struct(F.col("check_in_date").alias("night"), F.lit(1).alias("change")),
        F.struct(F.col("check_out_date").alias("night"), F.lit(-1).alias("change")),
    )
    changes = runs.join(rooms.select("room_id", "hotel_id").distinct(), "room_id").select("hotel_id", F.inline(ends))
    return occupancy_from_changes(changes, rooms)


def occupancy_from_changes(changes: DataFrame, rooms: DataFrame) -> DataFrame:
    """The occupancy of each hotel and night from ``changes`` (hotel_id, night, change): how many rooms
    more or fewer are occupied from that night on. Several changes of one night add up."""
    changes = changes.groupBy("hotel_id", "night").agg(F.sum("change").alias("change"))
    in_order = Window.partitionBy("hotel_id").orderBy("night")  # at most one row for each day of the calendar
    levels = changes.select(
        "hotel_id",
        F.col("night").alias("since"),
        F.lead("night").over(in_order).alias("until"),
        F.sum("change").over(in_order).alias("occupied_rooms"),
    )
    per_night = with_nights(levels.filter("occupied_rooms > 0"), "since", "until")
    return occupancy_rates(per_night, rooms)


def occupancy_rates(per_night: DataFrame, rooms: DataFrame) -> DataFrame:
    """``per_night`` (hotel_id, night, occupied_rooms) with the hotel's rooms and the share of them."""
    totals = rooms.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("rooms_total"))
    return per_night.join(totals, "hotel_id").select(
        "hotel_id",
        "night",
        "occupied_rooms",
        "rooms_total",
        (F.col("occupied_rooms") / F.col("rooms_total")).alias("occupancy"),
    )


def guest_summary(db: Db) -> DataFrame:
    """Per guest: bookings, cancellations, amount paid on its bookings and reviews given."""
    bookings = db["bookings"]
    b = bookings.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("bookings_count"),
        F.count_if(F.col("status") == F.lit(CANCELLED)).alias("cancelled_count"),
    )
    paid_per_booking = db["payments"].groupBy("booking_id").agg(F.sum("amount").alias("_paid"))
    owned = bookings.select("booking_id", "client_id").distinct()
    paid = (
        owned.join(paid_per_booking, "booking_id")
        .groupBy("client_id")
        .agg(F.sum("_paid").alias("total_paid"))
    )
    r = db["reviews"].groupBy("client_id").agg(
        F.count(F.lit(1)).alias("reviews_count"), F.sum("rating").alias("_rsum")
    )
    return (
        db["guests"]
        .join(b, "client_id", "left")
        .join(paid, "client_id", "left")
        .join(r, "client_id", "left")
        .select(
            "client_id",
            "first_name",
            "last_name",
            F.coalesce("bookings_count", F.lit(0)).cast("long").alias("bookings_count"),
            F.coalesce("cancelled_count", F.lit(0)).cast("long").alias("cancelled_count"),
            F.coalesce("total_paid", F.lit(0)).cast("long").alias("total_paid"),
            F.coalesce("reviews_count", F.lit(0)).cast("long").alias("reviews_count"),
            mean("_rsum", "reviews_count").alias("avg_rating_given"),
        )
    )


def hotel_scorecard(db: Db) -> DataFrame:
    """One row per hotel: rooms, reviews and mean rating, bookings, cancellations and stay."""
    rooms = db["rooms"].groupBy("hotel_id").agg(F.count(F.lit(1)).alias("rooms_count"))
    return (
        db["hotels"]
        .join(rooms, "hotel_id", "left")
        .join(hotel_review_stats(db), "hotel_id", "left")
        .join(bookings_per_hotel(db), "hotel_id", "left")
        .select(
            "hotel_id",
            F.col("name").alias("hotel_name"),
            "stars",
            "city",
            F.coalesce("rooms_count", F.lit(0)).cast("long").alias("rooms_count"),
            F.coalesce("review_count", F.lit(0)).cast("long").alias("review_count"),
            round_fraction("rating_sum", "review_count", 1).alias("avg_rating"),
            F.coalesce("bookings", F.lit(0)).cast("long").alias("bookings_count"),
            F.coalesce("cancelled", F.lit(0)).cast("long").alias("cancelled_count"),
            round_fraction(F.col("cancelled") * 100, "bookings", 2).alias("cancellation_rate"),
            round_fraction("nights", "bookings", 2).alias("avg_stay_nights"),
        )
    )


def payment_balance(db: Db) -> DataFrame:
    """Per distinct bookings row: payments count, amount paid and outstanding balance."""
    paid = db["payments"].groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("payments_count"), F.sum("amount").alias("paid")
    )
    rows = db["bookings"].distinct()
    return rows.join(paid, "booking_id", "left").select(
        "booking_id",
        "status",
        "total_price",
        F.coalesce("payments_count", F.lit(0)).cast("long").alias("payments_count"),
        F.coalesce("paid", F.lit(0)).cast("long").alias("paid"),
        (F.col("total_price") - F.coalesce("paid", F.lit(0))).cast("long").alias("balance"),
    )


def monthly_revenue_by_hotel(db: Db) -> DataFrame:
    """Payments received per hotel and month of the payment date. Payments are summed per
    booking and month first; each (booking, hotel) pair is used once."""
    per_booking = (
        db["payments"]
        .filter(F.col("date").isNotNull())
        .groupBy("booking_id", F.trunc("date", "month").alias("month"))
        .agg(F.sum("amount").alias("_amount"), F.count(F.lit(1)).alias("_n"))
    )
    owners = (
        db["bookings"].select("booking_id", "room_id").join(db["rooms"].select("room_id", "hotel_id"), "room_id")
        .select("booking_id", "hotel_id")
        .distinct()
    )
    return (
        per_booking.join(owners, "booking_id")
        .groupBy("hotel_id", "month")
        .agg(F.sum("_amount").cast("long").alias("revenue"), F.sum("_n").cast("long").alias("payments_count"))
    )


def hotel_kpis_by_month(db: Db) -> DataFrame:
    """Lodging KPIs per hotel and calendar month of the night stayed.

    A stay is a distinct blocking bookings row of a known room with check-out after check-in;
    each of its nights earns total_price / nights. occupied_nights counts distinct occupied
    room-nights, available_nights = the hotel's rooms × days in the month, revenue the earned
    amount of the month's nights; occupancy = occupied / available, adr = revenue per occupied
    room-night of the booked stays, revpar = revenue / available nights."""
    bookings = db["bookings"].filter(blocking())
    stays = bookings.select("booking_id", "room_id", "check_in_date", "check_out_date", "total_price").distinct()
    # Whole units and the rest are added apart: sums of whole numbers are exact in any order.
    length, amount = F.datediff("check_out_date", "check_in_date"), F.col("total_price") * F.col("nights")
    none = F.lit(0).cast("long")
    earned = with_months(stays, "check_in_date", "check_out_date").select(
        "room_id", "month", none.alias("_occupied"), F.col("nights").alias("_stay_nights"),
        F.floor(amount / length).alias("_whole"), (F.pmod(amount, length) / length).alias("_rest"),
    )
    runs = occupied_runs(bookings, "room_id", "check_in_date", "check_out_date")
    occupied = with_months(runs, "check_in_date", "check_out_date").select(
        "room_id", "month", "nights", none, F.lit(None).cast("long"), F.lit(None).cast("double")
    )
    rooms = db["rooms"]
    monthly = (
        earned.union(occupied)
        .join(rooms.select("room_id", "hotel_id").distinct(), "room_id")
        .groupBy("hotel_id", "month")
        .agg(
            F.sum("_occupied").alias("occupied_nights"),
            F.sum("_stay_nights").alias("_stay_nights"),
            (F.sum("_whole") + F.sum("_rest")).alias("revenue"),
        )
    )
    totals = rooms.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("_rooms"))
    days = F.dayofmonth(F.last_day("month"))
    out = monthly.join(totals, "hotel_id").withColumn("available_nights", (F.col("_rooms") * days).cast("long"))
    return out.select(
        "hotel_id",
        "month",
        F.col("occupied_nights").cast("long"),
        "available_nights",
        (F.col("occupied_nights") / F.col("available_nights")).alias("occupancy"),
        F.col("revenue").alias("revenue"),
        (F.col("revenue") / F.col("_stay_nights")).alias("adr"),
        (F.col("revenue") / F.col("available_nights")).alias("revpar"),
    )


def repeat_guests_by_hotel(db: Db) -> DataFrame:
    """Guest loyalty per hotel: guests with a non-cancelled booking (status present and not
    cancelled) of one of its rooms, those with two or more such bookings there, and the
    repeat share. A booking that is stored twice counts once."""
    stays = db["bookings"].filter(blocking()).select("room_id", "client_id", "booking_id")
    per_guest = (
        stays.join(db["rooms"].select("room_id", "hotel_id").distinct(), "room_id")
        .select("hotel_id", "client_id", "booking_id").distinct()
        .groupBy("hotel_id", "client_id")
        .agg(F.count(F.lit(1)).alias("_stays"))
    )
    return per_guest.groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("guests"),
        F.count_if(F.col("_stays") >= 2).alias("repeat_guests"),
    ).select(
        "hotel_id",
        "guests",
        "repeat_guests",
        round_fraction(F.col("repeat_guests") * 100, "guests", 2).alias("repeat_share_pct"),
    )
