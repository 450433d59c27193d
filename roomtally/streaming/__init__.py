"""Structured Streaming jobs that keep stored tables up to date as bookings and changes arrive.

The feeds deliver duplicates and data that is weeks late, yet every row must count exactly once.
No watermark can guarantee that, so the jobs set none and keep their state on disk in RocksDB.
"""
