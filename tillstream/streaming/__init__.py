"""Structured Streaming jobs, one module per subject area.

Each job takes a session, ``source``, ``output`` and ``settings``. By default it processes the available data, stops
and returns its output so far. Calling it again with the same ``output`` resumes from the checkpoint. Set
``Settings.trigger_seconds`` to keep it running. The term *delivery*, as in ``delivery_no``, means one micro-batch.
"""
