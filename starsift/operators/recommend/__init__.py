"""Hold-out splitting, recommenders, routing and evaluation."""
