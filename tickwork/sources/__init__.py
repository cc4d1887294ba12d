"""Readers and writers: declared-schema table scans, the raw landing zone and
the date-partitioned stores the daily jobs replace idempotently."""
