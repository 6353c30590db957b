"""End-to-end plans: the monthly report build, its CSV export and the historical backfill."""
