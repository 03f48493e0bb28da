"""Streaming jobs that update tables incrementally as submissions, downloads and index pages arrive.

Each run processes the files that have arrived since the previous run and returns the stored result.
Progress is checkpointed in the warehouse, so rerunning on a schedule or after a crash neither loses
nor duplicates rows. No job uses a watermark, because submissions can arrive arbitrarily late.
"""
