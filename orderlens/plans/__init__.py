"""Batch jobs that write tables: load, audit, quarantine, publish, alert and report runs.

Every job overwrites its outputs, so a rerun or a restart after a failure leaves the same
tables and never doubled rows. Row counts in the returned summaries are read back from the
written tables, so they describe what was actually published.
"""
