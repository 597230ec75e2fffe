"""Cost imputation, model text classification, segmentation, recommendations and forecasting."""
