"""Structured Streaming jobs that maintain tables equivalent to their batch counterparts.

Wearables sync days or weeks late and late data must not be dropped, so there are no watermarks.
State that grows with history is kept in partitioned tables instead of in the executors' state
store. Only aggregates with a small, stable set of keys use streaming state.
"""
