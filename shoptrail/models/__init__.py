"""Models trained on the event log: forecasting, propensity, segmentation and recommendations."""
