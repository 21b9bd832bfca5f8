"""innkeep: Spark jobs for lodging and reservation data.

Reports, lookups, integrity checks, change feeds and history, analyses, generation, loads and
streams over hotels, rooms, guests, bookings, payments, reviews, services and room status
history. See the README for the job list.
"""
