"""Models trained on the reconciled data: pricing, demand, record linkage and anomaly detection."""
