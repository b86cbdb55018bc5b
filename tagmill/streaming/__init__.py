"""Streaming jobs. None uses a watermark, because late-arriving files must never be dropped."""
