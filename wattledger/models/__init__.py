"""Training, persistence and scoring of the anomaly detector and power forecasters on Spark."""
