"""Streaming jobs: exact-lateness window streams, clamped time, co-group, appends and line streams."""
