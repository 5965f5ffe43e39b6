"""Bloom filter used to exclude unaffected texts from deduplication shuffles."""

from failsift.operators.screening import MAX_SCREENED_KEYS, screen

__all__ = ["MAX_SCREENED_KEYS", "screen"]
