"""Prediction and scoring models built from the logs."""
