"""Feature engineering, MLlib models and model evaluation."""
