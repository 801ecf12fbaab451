"""Models trained on event data: user segmentation, forecasting and invalid-traffic scoring."""
