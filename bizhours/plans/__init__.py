"""Batch jobs for nightly reports, related analyses and table maintenance."""
