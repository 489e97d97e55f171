"""Domain-independent operators that stay parallel under heavy key skew."""
