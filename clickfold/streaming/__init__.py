"""Structured Streaming jobs: continuous compaction, archiving and live monitors."""
