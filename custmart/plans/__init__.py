"""Logical plans: the extract catalogue, the account mart, the customer feed and the jobs."""
