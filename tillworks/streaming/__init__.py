"""Structured Streaming jobs that incrementally update the shop's tables and reports.

Each micro-batch runs through the same operators as the batch jobs and is committed, along with its
state, as one version of the output directory. Storing state in those tables instead of a per-key
stateful function lets a hot key, such as an order or email, be distributed across many tasks.
"""

from tillworks.streaming.access import access_guard_stream, search_trends_stream
from tillworks.streaming.reports import (
    category_ranking_stream,
    product_statistics_stream,
)

__all__ = []
