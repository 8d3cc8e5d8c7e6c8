"""Table operators that are parameterized by column name and robust to data skew."""
