"""Spark ML prediction and segmentation models trained on current records."""
