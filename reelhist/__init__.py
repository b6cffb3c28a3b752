"""reelhist: video-channel snapshot history on Spark.

Turns repeated per-channel exports of video statistics into a video
catalog with franchise tags, a channel membership history and a metric
history with view and like gains, carrying forward videos that vanished.
"""

__all__ = ["schemas"]
