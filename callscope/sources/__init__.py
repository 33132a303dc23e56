"""Table sources and sinks: mediated records, CSV exports, saved reports, synthetic data."""
