"""Graph analyses of product co-purchases, customer identities and seller-destination routes."""
