"""Fitted models: player predictions, segments, ratings, recommendations and forecasts."""
