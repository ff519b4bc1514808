"""DataFrame → DataFrame operators of the notice pipeline."""
