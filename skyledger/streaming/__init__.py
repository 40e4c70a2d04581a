"""Structured Streaming jobs that consume live feeds.

Each job is a ``FeedJob`` whose ``start`` accepts any stream with the feed's schema. The ``stream_*`` functions take
``(spark, source)`` like the batch jobs: they replay the source's archived feed through the job and return its result.
"""
