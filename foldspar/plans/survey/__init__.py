"""Feature engineering and models for predicting youth employment from labour survey responses."""
