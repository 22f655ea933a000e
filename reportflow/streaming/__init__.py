"""Streaming jobs that update tables incrementally as data arrives.

Each invocation processes all new data and then stops, so it can be scheduled at any interval.
Offsets and state are checkpointed alongside the tables. No watermarks are used, so late data is
never dropped. Results do not depend on arrival order or restarts.
"""
