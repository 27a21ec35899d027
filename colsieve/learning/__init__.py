"""Classifier training, feature subset scoring and subset search."""
