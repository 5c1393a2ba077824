"""ML models that infer what rules cannot: owners, provinces, pay types, lapse (churn) risk and usage segments.

Each training function saves its model and a quality report under a caller-specified directory.
"""
