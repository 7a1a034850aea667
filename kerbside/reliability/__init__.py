"""Bus reliability metrics: prediction error, ghost buses, headways, crowding and speed."""
