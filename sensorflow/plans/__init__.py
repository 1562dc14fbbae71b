"""Job plans, per-query entry functions and their reference SQL."""
