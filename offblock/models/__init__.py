"""Prediction, forecasting, clustering and anomaly detection models trained on flight history."""
