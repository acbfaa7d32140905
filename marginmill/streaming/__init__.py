"""Structured Streaming jobs that update tables incrementally as exports arrive.

Lines can be posted months late and none may be dropped, so no job uses a watermark. Each job stores its
table and checkpoint under one folder and resumes from that checkpoint.
"""
