"""Structured Streaming jobs that incrementally update stored tables from bookings and purchases.

Each job takes streaming DataFrames and a store, and returns the started query. Bookings can arrive months
late and must not be dropped, so no job sets a watermark. State is therefore unbounded, and
`millrace.session.build_session` keeps it on disk in the RocksDB state store.
"""
