"""Typed table readers and versioned, idempotent writers."""
