"""The lake's jobs as Structured Streaming queries over incoming files.

They reuse the batch operators, so a stream that has caught up matches the batch result regardless of
arrival order, micro-batch size or restarts.
"""
