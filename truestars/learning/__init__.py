"""Distributed model training for sentiment, ratings, abuse, biases and product profiles."""
