"""Models trained on the price history. Only model parameters are collected to the driver."""
