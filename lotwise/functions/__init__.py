"""Column expressions: text folding, number and date parsing, file ids,
classification rules, pricing formulas and display formats."""
