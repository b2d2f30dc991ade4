"""Structured Streaming jobs over the weekly stat feed."""
