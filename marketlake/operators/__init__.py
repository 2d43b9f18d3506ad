"""DataFrame -> DataFrame operators of the filing, store, price and report flows."""
