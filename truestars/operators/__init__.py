"""DataFrame transformations for cleaning, features and scoring, plus shared skew-safe helpers."""
