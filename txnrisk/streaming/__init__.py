"""Structured Streaming jobs that incrementally update tables as payments arrive.

Each job processes all available input, stops and returns its table, unless ``pace`` sets a processing-time trigger.
Rerunning a job with the same ``output`` directory resumes from its checkpoint. The jobs use no watermarks, so late
data is never dropped and results do not depend on micro-batch boundaries or arrival order.
"""
