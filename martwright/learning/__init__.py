"""Predictive models trained on the firm's historical data."""
