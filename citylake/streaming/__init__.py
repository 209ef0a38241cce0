"""Restartable streams that merge fetched pages as they arrive."""
