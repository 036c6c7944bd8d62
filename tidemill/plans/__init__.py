"""Load plans: migrations, refreshes, imports and request runs."""
