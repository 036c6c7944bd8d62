"""Structured Streaming jobs: continuous appends, running rollups, late-day refreshes, record loads."""
