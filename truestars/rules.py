"""Thresholds and weights for the confidence and reliability scores."""

from dataclasses import dataclass


@dataclass(frozen=True)
class ScoringRules:
    """Scoring parameters. All threshold comparisons are strict inequalities."""

    # Features
    recent_days: int = 90
    velocity_period_days: int = 30
    vote_cap_quantile: float = 0.99
    zscore_threshold: float = 3.0
    iqr_factor: float = 1.5

    # Confidence: bonuses and rewards
    max_score: float = 5.0
    helpful_weight: float = 0.1
    verified_weight: float = 0.2
    reward: float = 0.5
    diverse_above_users: int = 10
    verified_above_ratio: float = 0.7
    established_after_days: int = 365

    # Confidence: penalties
    low_volume_below: int = 5
    low_volume_penalty: float = 1.0
    repeat_weight: float = 2.0
    burst_above_recent_ratio: float = 0.8
    burst_above_velocity: float = 10.0
    burst_penalty: float = 0.5
    outlier_penalty: float = 0.5

    # Reliability
    few_reviewers_below: int = 3
    single_review_share: float = 0.25


DEFAULT_RULES = ScoringRules()
