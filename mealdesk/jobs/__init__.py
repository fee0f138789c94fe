"""Batch jobs that build, refresh, repair, publish and export tables."""
