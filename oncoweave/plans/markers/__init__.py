"""Marker results: current state, version history and derived tumor subtypes."""
