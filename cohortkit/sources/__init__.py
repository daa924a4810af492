"""Typed scans of the input tables, sheet export readers and table writers."""
