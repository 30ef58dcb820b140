"""Telecom churn: subscriber features, exploratory analysis and churn prediction."""
