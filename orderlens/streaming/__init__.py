"""Structured Streaming jobs over the order and order-line extracts.

Sources are extract folders: every new file whose name starts with the table name is a new
micro-batch input. Progress lives in the query's checkpoint location, and every sink write is
keyed by the micro-batch id, so a restarted query resumes without loss or double counting.
"""
