"""Structured Streaming jobs that incrementally update workspace tables.

Rows can arrive years late and must still be processed, so no job uses a watermark. Each job returns
its running ``StreamingQuery``. By default it processes the available data and stops, and can then
be restarted from its checkpoint.
"""
