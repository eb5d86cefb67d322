"""Column expressions shared by the operators: exact kWh arithmetic, calendar
parts and text parsers.  All are built-in Spark expressions, so they stay in
whole-stage code generation."""
