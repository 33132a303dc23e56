"""Structured Streaming versions of the ingest, cleaning and report jobs.

Every job reads a landing folder as a stream, keeps its progress in a
checkpoint folder and writes to a table folder; a stop and restart resumes
from the checkpoint without losing or double counting records.
"""
