"""Recommended hotels and anonymous copies of guests. All rows are made up, but for the stored tables."""

import random
from collections import Counter, defaultdict

import pytest

from innkeep.operators import changes
from innkeep.operators.anonymise import anonymised
from innkeep.operators.guests import duplicate_guests
from innkeep.operators.integrity import check_lengths, check_unique
from innkeep.operators import recommend
from innkeep.operators.recommend import recommend_hotels
from innkeep.plans import jobs
from innkeep.schema import CANCELLED, CONFIRMED
from innkeep.sources.tables import read_table, read_tables

from fixtures import D, make_db

SPLIT = D(2025, 7, 1)


def visits(db, known):
    """Hotels by guest, from stays before the split or from later ones."""
    hotels = {r.hotel_id for r in db["hotels"].collect()}
    of_room = {r.room_id: r.hotel_id for r in db["rooms"].collect() if r.hotel_id in hotels}
    seen = defaultdict(set)
    for b in db["bookings"].collect():
        if b.status not in (None, CANCELLED) and (b.check_in_date < SPLIT) == known and b.room_id in of_room:
            seen[b.client_id].add(of_room[b.room_id])
    return seen, set(of_room.values())


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_recommendations_hit_later_stays_as_often_as_the_most_visited_hotels(spark, data_dir, name):
    db = read_tables(spark, f"{data_dir}/{name}", ["bookings", "rooms", "hotels"])
    (known, hotels), (later, _) = visits(db, True), visits(db, False)
    got = defaultdict(list)
    for r in sorted(recommend_hotels(db).collect()):
        got[r.client_id].append(r.hotel_id)
        assert r.rank == len(got[r.client_id])
    assert got.keys() == known.keys()
    count = Counter(h for own in known.values() for h in own)
    popular = sorted(hotels, key=lambda h: (-count[h], h))
    hits = wanted = 0
    for guest, own in got.items():
        assert len(set(own)) == len(own) == min(10, len(hotels - known[guest])) and not known[guest] & set(own)
        hits += len(later[guest] & set(own))
        wanted += len(later[guest] & set([h for h in popular if h not in known[guest]][:10]))
    assert hits >= 0.9 * wanted


def test_guests_who_stay_in_one_city_get_its_hotels_first(spark):
    rng = random.Random(5)
    hotels = [(h, f"H{h}", 3, [" Omsk", "tver", None][h % 3] if h < 29 else "Kazan", None) for h in range(30)]
    bookings = []
    for guest in range(60):
        for hotel in rng.sample([h for h in range(28) if h % 3 == guest % 2], 4):
            bookings.append((len(bookings), guest, hotel, D(2025, 1, 1), D(2025, 1, 2), 5, CONFIRMED))
    db = make_db(spark, hotels=hotels, rooms=[(h, h, None, 5, 1) for h in range(29)], bookings=bookings + bookings[:9])
    got = recommend_hotels(db, most=5).collect()
    assert len(got) == 300 and all(r.hotel_id % 3 == r.client_id % 2 for r in got)
    assert recommend_hotels(make_db(spark)).collect() == []


def test_no_guest_is_matched_with_long_lists_of_hotels(spark):
    """Guests who know many hotels get as few candidates as others: positions, not hotels, are left out."""
    known = spark.createDataFrame([(g, h) for g in (1, 2) for h in range(1, 60) if g == 1 or h == 3], "client_id long, hotel_id long")
    ranked = spark.range(1, 101).selectExpr("'' AS place", "id AS hotel_id", "id AS position")
    lists = {r.client_id: r for r in recommend._unknown_positions(known, ranked, 4).collect()}
    assert lists[1].positions == [60, 61, 62, 63] and lists[2].positions == [1, 2, 4, 5]
    assert [(r.n, r.n_all, r.last_position) for r in (lists[1], lists[2])] == [(59, 59, 63), (1, 1, 5)]


def same(one, two):
    """Whether equal values in one list are equal in the other, and different ones different."""
    return len(set(one)) == len(set(two)) == len(set(zip(one, two)))


def test_stand_ins_clash_exactly_as_their_originals_do(spark, data_dir):
    odd = ["Anna", "anna", "ANNA", " Anna", "Anna ", "aNNa", "", "  ", None, "Ёж", "ёж", "İx", "𝔘a", "a\tb", "\t", "x" * 200, "x" * 201, "X" + "x" * 200, "1", "a" * 150, "a" * 151]
    made_up = spark.createDataFrame([(n, t, t, t) for n, t in enumerate(odd)], "client_id long, first_name string, last_name string, email string")
    rows = made_up.union(read_table(spark, f"{data_dir}/sf0.001", "guests")).union(
        read_table(spark, f"{data_dir}/odd", "guest_changes").select(made_up.columns))
    before, after, other = rows.collect(), anonymised(rows, "one").collect(), anonymised(rows, "two").collect()
    assert after == anonymised(rows, "one").collect()
    for column in ("first_name", "last_name", "email"):
        old, new = ([r[column] for r in table] for table in (before, after))
        kept = [t is None or not t.strip(" ") for t in old]
        assert all((a == b) == k for a, b, k in zip(old, new, kept)) and same(old, new)
        plain = [[t and t.strip(" ").lower() for t in texts] for texts in (old, new)]
        assert same(*plain) and not {t for t, k in zip(plain[0], kept) if not k} & set(plain[1])
        assert all(k or (len(a) > 200) == (len(b) > 200) for a, b, k in zip(old, new, kept))
        assert not {r[column] for r, k in zip(other, kept) if not k} & set(new)


def test_checks_find_the_same_on_the_copy(spark, data_dir):
    db = read_tables(spark, f"{data_dir}/sf0.01")
    copy = db | {"guests": anonymised(db["guests"], "key")}
    for find in (check_unique, check_lengths, lambda tables: duplicate_guests(tables["guests"])):
        assert Counter(find(db).collect()) == Counter(find(copy).collect())
    feed = read_table(spark, f"{data_dir}/sf0.01", "guest_changes")
    decided = [
        Counter(r[:] for r in changes.guest_decisions(tables, rows).select("seq", "accepted", "reason").collect())
        for tables, rows in ((db, feed), (copy, anonymised(feed, "key")))
    ]
    assert decided[0] == decided[1]
    both = jobs.anonymise_guests(spark, f"{data_dir}/sf0.001", "key")
    assert both.groupBy("table_name").count().count() == 2
    assert both.where("table_name = 'guests'").count() == read_table(spark, f"{data_dir}/sf0.001", "guests").count()
