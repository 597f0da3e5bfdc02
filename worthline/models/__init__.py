"""Models for spam token detection, segmentation, forecasting, account classification and entity resolution."""
