"""Column expressions shared by the operators; no DataFrame is built here."""
