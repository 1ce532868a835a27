"""Statistical models for trends, indexes, clustering, forecasting and risk scoring."""
