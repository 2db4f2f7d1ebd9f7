"""Scoring, classification and forecasting models that help editors prioritise their work."""
