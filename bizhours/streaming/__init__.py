"""Streaming jobs that incrementally maintain a stored result.

Every job owns one folder for its checkpoint and its tables, and has the same two methods:
`writer(stream, ...)` returns a `DataStreamWriter` for the caller to set a trigger on and start,
and `result()` reads the output so far. Jobs that start from the listings also have `initialize`,
which must be called first. Writes are keyed by Spark's batch ID, so replaying a batch after a
restart neither loses nor duplicates rows.
"""
