"""Scoring, segmentation, recommendation and forecasting models built on the warehouse tables."""
