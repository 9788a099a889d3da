"""Rating, forecasting and clustering models trained on the feed tables."""
