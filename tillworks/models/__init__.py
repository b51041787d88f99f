"""Predictive models trained on the shop's tables. A fitted model is a table plus a few scalar parameters."""
