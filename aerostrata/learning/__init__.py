"""Machine learning models trained on the gold tables.

Each job trains on historical data, saves its model under `models/<name>/<run>/` in the warehouse,
scores with the saved model, and writes evaluation metrics to a `report.json` alongside it.
"""
