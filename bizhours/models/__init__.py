"""Models for imputing missing listing data and forecasting the review feed."""
