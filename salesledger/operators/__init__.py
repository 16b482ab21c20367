"""DataFrame operators: typing, rate joins, sales, backfill, storage."""
