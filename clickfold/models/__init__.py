"""Models trained across links: forecasting, segmentation, link grouping and bot scoring."""
