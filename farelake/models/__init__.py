"""Statistical models for retention, coaching and supply planning."""
