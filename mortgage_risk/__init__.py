"""Month-end credit-loss provisioning (IFRS 9) for mortgage portfolios, on Spark."""
