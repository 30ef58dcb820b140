"""Vehicle insurance: policy features and claim prediction."""
