"""Plain row-by-row models of the change rules, applied one change at a time in seq order.

They are the executable statement of the rules that the set-based Spark operators must
reproduce exactly.
"""

from __future__ import annotations

CONFIRMED = "подтверждено"
CANCELLED = "отменено"
COMPLETED = "завершено"
OCCUPIED = "занят"
STATUSES = {CONFIRMED, CANCELLED, COMPLETED}


def distinct_by_seq(changes: list[dict]) -> list[dict]:
    seen = {}
    for c in changes:
        seen.setdefault(c["seq"], c)
    return [seen[s] for s in sorted(seen)]


class History:
    """Room status history with the write trigger's update rule."""

    def __init__(self, rows: list[dict]):
        self.rows = [dict(r) for r in rows]
        self.next_id = max((r["history_id"] for r in rows), default=0) + 1
        self.by_room: dict = {}
        for r in self.rows:
            self.by_room.setdefault(r["room_id"], []).append(r)

    def gate(self, room_id, check_in) -> bool:
        open_rows = [r for r in self.by_room.get(room_id, []) if r["valid_to"] is None]
        return not open_rows or max(r["valid_from"] for r in open_rows) < check_in

    def apply(self, room_id, check_in, check_out) -> None:
        for r in self.by_room.get(room_id, []):
            if r["valid_to"] is None:
                r["valid_to"] = check_in
        row = {
            "history_id": self.next_id,
            "room_id": room_id,
            "status": OCCUPIED,
            "valid_from": check_in,
            "valid_to": check_out,
        }
        self.rows.append(row)
        self.by_room.setdefault(room_id, []).append(row)
        self.next_id += 1


def update_room_history(history: list[dict], changes: list[dict], room_ids: set) -> tuple[list[dict], dict]:
    """(new history rows, {seq: reason} for rejected acting changes)."""
    h = History(history)
    rejected = {}
    for c in distinct_by_seq(changes):
        if c["status"] != CONFIRMED:
            continue
        if c["check_out_date"] <= c["check_in_date"]:
            rejected[c["seq"]] = "dates"
        elif c["room_id"] not in room_ids:
            rejected[c["seq"]] = "room"
        elif not h.gate(c["room_id"], c["check_in_date"]):
            rejected[c["seq"]] = "history"
        else:
            h.apply(c["room_id"], c["check_in_date"], c["check_out_date"])
    return h.rows, rejected


BOOKING_VALUES = ("client_id", "room_id", "check_in_date", "check_out_date", "total_price", "status")


def write_bookings(
    bookings: list[dict], guest_ids: set, room_ids: set, history: list[dict], changes: list[dict]
) -> tuple[dict, list[dict], list[dict]]:
    """({seq: (booking_id, accepted, reason)}, new bookings rows, new history rows)."""
    rows = [dict(b) for b in bookings]
    ids = {b["booking_id"] for b in rows}
    by_id: dict = {}
    for r in rows:
        by_id.setdefault(r["booking_id"], []).append(r)
    h = History(history)
    decisions = {}
    for c in distinct_by_seq(changes):
        reason = None
        if c["op"] not in ("insert", "update"):
            reason = "bad_op"
        elif c["check_out_date"] <= c["check_in_date"]:
            reason = "dates"
        elif c["total_price"] <= 0:
            reason = "price"
        elif c["status"] is not None and c["status"] not in STATUSES:
            reason = "enum"
        elif c["client_id"] not in guest_ids or c["room_id"] not in room_ids:
            reason = "fk"
        elif c["op"] == "insert" and c["booking_id"] in ids:
            reason = "duplicate_id"
        elif c["op"] == "update" and c["booking_id"] not in ids:
            reason = "unknown_id"
        elif c["status"] == CONFIRMED and not h.gate(c["room_id"], c["check_in_date"]):
            reason = "history"
        decisions[c["seq"]] = (c["booking_id"], reason is None, reason)
        if reason is not None:
            continue
        if c["op"] == "insert":
            row = {"booking_id": c["booking_id"], **{k: c[k] for k in BOOKING_VALUES}}
            rows.append(row)
            by_id.setdefault(c["booking_id"], []).append(row)
            ids.add(c["booking_id"])
        else:
            for r in by_id[c["booking_id"]]:
                r.update({k: c[k] for k in BOOKING_VALUES})
        if c["status"] == CONFIRMED:
            h.apply(c["room_id"], c["check_in_date"], c["check_out_date"])
    return decisions, rows, h.rows


def add_clients(guests: list[dict], changes: list[dict]) -> tuple[dict, list[dict]]:
    """({seq: accepted}, new guests rows) for the inserts of a guest feed."""
    rows = [dict(g) for g in guests]
    ids = {g["client_id"] for g in rows}
    emails = {g["email"] for g in rows if g["email"] is not None}
    decisions = {}
    for c in distinct_by_seq([c for c in changes if c["op"] == "insert"]):
        ok = (
            c["first_name"] is not None
            and c["last_name"] is not None
            and c["email"] is not None
            and c["client_id"] not in ids
            and c["email"] not in emails
        )
        decisions[c["seq"]] = ok
        if ok:
            rows.append({k: c[k] for k in ("client_id", "first_name", "last_name", "email")})
            ids.add(c["client_id"])
            emails.add(c["email"])
    return decisions, rows


def apply_guest_changes(guests: list[dict], changes: list[dict]) -> tuple[dict, dict]:
    """({seq: (accepted, reason)}, {client_id: row}) for inserts and updates of a guest feed,
    keeping emails unique across current guests."""
    current = {g["client_id"]: dict(g) for g in guests}
    decisions = {}
    for c in distinct_by_seq(changes):
        reason = None
        if c["op"] not in ("insert", "update"):
            reason = "bad_op"
        elif c["first_name"] is None or c["last_name"] is None or c["email"] is None:
            reason = "null"
        elif c["op"] == "insert" and c["client_id"] in current:
            reason = "exists"
        elif c["op"] == "update" and c["client_id"] not in current:
            reason = "missing"
        elif any(g["email"] == c["email"] and cid != c["client_id"] for cid, g in current.items()):
            reason = "email"
        decisions[c["seq"]] = (reason is None, reason)
        if reason is None:
            current[c["client_id"]] = {k: c[k] for k in ("client_id", "first_name", "last_name", "email")}
    return decisions, current
