"""Runnable jobs: each reads the stored tables under a data folder and returns
its result as a DataFrame (or writes it and returns what was written)."""
