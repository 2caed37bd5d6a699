"""Reports on prices and listings.

Bars can be heavily skewed towards one pair, so they are only sorted within a day. Windows over a pair's full
history run on hourly or daily aggregates, whose row count is bounded by the date range.
"""
