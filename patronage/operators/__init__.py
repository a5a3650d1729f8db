"""Generic DataFrame operators that are independent of the marketplace domain and tolerate data skew."""
