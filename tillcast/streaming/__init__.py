"""Structured Streaming jobs that incrementally update tables in an output folder.

No stream uses a watermark, because a restatement can arrive years late and must still be applied.
"""
