"""Readers for the mart's tables and for the inputs that arrive beside it."""
