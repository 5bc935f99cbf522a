"""Sales, product, buyer, delivery, seller and review reports. Amounts are in integer cents."""
