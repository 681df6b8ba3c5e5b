"""Streaming jobs that incrementally update stored tables as files land.

Each job processes all files that have landed since its checkpoint and then returns its table, so it
can run on any schedule. Corrections are applied however late they arrive, which rules out watermarks:
a row's latest version is determined by its arrival sequence number, not by processing time.
"""
