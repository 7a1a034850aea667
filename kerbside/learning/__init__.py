"""Models trained on bus tracking data: prediction correction, ghost bus risk, forecasts, clusters and incidents."""
