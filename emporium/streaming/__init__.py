"""Structured Streaming jobs over the shop's feeds.

Every job reads a table folder as a file stream, keeps its progress in a
checkpoint below a run folder, and writes to sinks that tolerate replays of
a micro-batch (exactly-once results across stops and restarts). A job
function runs the stream until the available input is consumed and returns
the sink's current content as a batch DataFrame.
"""
