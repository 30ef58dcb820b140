"""MLlib pipeline stages for the library's fitted transforms.

They compose with built-in MLlib stages, so preprocessing and an estimator can be fitted as one ``Pipeline``, saved
as one ``PipelineModel`` and used to score raw rows in any later session that can import this package.
"""
