"""Diagnostics for failed checks: rows dropped by cleaning, and join row loss or fan-out."""
