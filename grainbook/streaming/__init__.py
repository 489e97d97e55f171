"""Streaming jobs that incrementally update stored tables from the feeds.

The feeds deliver rows more than once, days late and out of order, none of which may affect the results.
The jobs therefore use no watermarks, which would drop late data. Each job keeps its state in Spark's state
store or in a table in the target, and late-arriving rows correct earlier output.

A job processes all available files and returns its table, or can be configured with ``StreamOptions`` to run until
stopped. When restarted on the same target, it resumes from its checkpoint.
"""
