"""Incremental jobs built on Structured Streaming.

Every job returns its started query. By default it processes the available data and stops; with
``every`` it keeps running at that trigger interval. In both modes it resumes from a checkpoint in
the warehouse and does nothing when there is no new data. Watermarks are not used, because
corrections must be applied however late they arrive.
"""
