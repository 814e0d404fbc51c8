"""Daily reconciliation: business rules, the job that publishes the outputs, and backlog replay."""
