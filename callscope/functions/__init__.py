"""Column expressions shared by the operators: parsing, measures, carriers, pricing."""
