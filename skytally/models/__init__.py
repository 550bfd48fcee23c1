"""Models trained on flight data: prediction, forecasting, clustering and anomaly detection."""
