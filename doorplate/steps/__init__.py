"""Idempotent write steps: each can be interrupted, rerun or forced without losing or duplicating rows."""
