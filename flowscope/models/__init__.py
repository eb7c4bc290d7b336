"""Network traffic models: behaviour clustering, anomaly scoring, classification and forecasting."""
