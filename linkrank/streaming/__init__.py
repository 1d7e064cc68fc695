"""Structured Streaming jobs that incrementally update tables as files arrive in a landing directory.

Late data is always processed, so no job sets a watermark. Each job stores its tables and checkpoints
in one directory, and restarting from that directory neither loses nor duplicates data.
"""
