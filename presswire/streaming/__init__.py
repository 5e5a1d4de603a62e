"""Structured Streaming jobs built on the batch operators.

Each job takes a streaming DataFrame (a topic or a folder of files), writes
through a checkpointed sink and can be stopped and restarted without losing
or repeating rows.  Jobs that must equal a batch report exactly keep the
current row per key in the state store; their ``long_run`` variants bound
state with a watermark instead.
"""
