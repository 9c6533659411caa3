"""Trainable models: the feature scaler, three classifier families and the response model."""
