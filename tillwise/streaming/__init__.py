"""Structured Streaming jobs over landing files: cleaning with a quarantine
side output, running store-day sales, the live incentive and customer reports,
and the landing-file audit."""
