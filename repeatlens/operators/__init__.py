"""DataFrame → DataFrame operators of the retention analytics."""
