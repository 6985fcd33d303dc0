"""Defect risk: rule-based scoring, ML models, model evaluation and tuning."""
