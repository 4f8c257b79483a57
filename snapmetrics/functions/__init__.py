"""Column helpers shared by the operators: exact rounding, ranking and label rules."""
