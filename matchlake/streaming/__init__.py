"""Structured Streaming jobs.

Logs can arrive days late, so no job uses a watermark: late data is never dropped, and the final tables do not depend
on micro-batch boundaries. Each job returns a configured writer to run with `feeds.start`. A job's checkpoint and
output must stay in sync: keep both or reset both.
"""
