"""Readers, the landing-folder manifest and the activity-file decoder."""
