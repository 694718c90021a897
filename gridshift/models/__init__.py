"""Statistical models that isolate a cut-off's effect from noise, seasonality and confounders."""
