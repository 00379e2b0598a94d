"""Training, tuning, persistence, scoring and explainability for the churn models."""
