"""Classifiers and their validation, calibration and persistence."""
