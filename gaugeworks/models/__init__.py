"""Training, tuning and serving of the models that predict a reading's alert status."""
