"""Models for device and account inference, segmentation, bot detection and forecasting."""
