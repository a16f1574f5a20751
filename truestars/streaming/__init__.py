"""Structured Streaming jobs that keep tables up to date as reviews arrive.

Reviews can arrive over a year late, and clock skew can produce future timestamps. Only the hourly
counts, which must be finalized, therefore use a watermark on the review's event time, and they
write late rows to a separate table. All other jobs process every row, however late it arrives.
"""
