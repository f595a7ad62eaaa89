"""Point-in-time behavioural features from impression, click and payment logs, on Spark."""

__version__ = "0.1.0"
