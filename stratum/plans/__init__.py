"""Layer loads (full and incremental) and the runner that chains them."""
