"""Machine learning alternatives to the rule-based marts. Each job saves its model and evaluation metrics."""
