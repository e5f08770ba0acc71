"""Predictive models trained on order events."""
