"""Column expressions: text rules, lenient numbers, exact rounding, time layouts."""
