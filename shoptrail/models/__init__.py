"""Models for purchase propensity, RFM clustering and daily forecasting, each with its own evaluation."""
