"""Structured Streaming jobs: feeds applied as they arrive, restartable.

Every job checkpoints its progress, so a stopped run resumes where it was.
Versions are ordered by their own timestamps, never by arrival, and no row is
dropped for lateness (there is no watermark that would discard data).
"""
