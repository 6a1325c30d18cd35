"""Structured Streaming versions of the hourly jobs.

Every stream reads files as they arrive, keeps its progress in a
checkpoint folder (so a restart resumes where it stopped) and runs with an
``availableNow`` trigger: it processes what has arrived and stops, which
is how an hourly schedule drives it.
"""
