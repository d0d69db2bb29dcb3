"""Structured Streaming jobs over the live readings feed.

Readings arrive in ``received_at`` order, some of them weeks late, and
corrected versions later still.  The streaming jobs keep every result exact
under that: late rows are never dropped (no watermark discards data), and a
correction retracts the contribution of the version it replaces.
"""
