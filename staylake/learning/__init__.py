"""Machine learning models for cancellation risk, nightly prices, market segmentation and demand forecasting."""
