"""Models trained on the warehouse tables: forecasts, factors, segments and scores."""

from datetime import datetime

# Exclusive training cutoff for models that are evaluated on later data.
TRAINING_END = datetime(2025, 1, 1)
