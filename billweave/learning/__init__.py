"""Models trained on billing history: churn, payment failure, customer value, segmentation and anomaly detection."""
