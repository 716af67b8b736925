"""Streaming jobs that update products incrementally as daily effort files arrive.

Rows can arrive over a year late and must still be counted, so a watermark cannot bound Spark's
state store. State is persisted in tables instead, and each batch reads and rewrites only the data
it affects.
"""
