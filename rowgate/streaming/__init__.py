"""Structured Streaming jobs: landing files to Bronze, per-file checks, Bronze batches
to Silver, the quarantine and the daily revenue mart."""
