"""Score social posts by their ratio, replies / (favorites + retweets), on Spark."""

__version__ = "0.1.0"
