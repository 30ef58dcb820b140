"""Census ward pipelines: geospatial features, household features and regression models."""
