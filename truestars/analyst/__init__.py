"""Cleaning and scoring for analysts who write SQL and no Python."""
