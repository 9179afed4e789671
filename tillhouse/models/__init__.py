"""Models trained on historical data: incident and void scoring, forecasts, store segmentation and promotion effects."""
