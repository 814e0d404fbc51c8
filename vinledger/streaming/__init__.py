"""Streaming jobs that process feed rows and confirmations as they arrive.

Rows can arrive weeks late and must still be processed, so no job drops late data with a
watermark. Job state is kept in tables in the job's store, where it can grow beyond
executor memory and where joins skewed by a hot VIN can still be split.
"""
