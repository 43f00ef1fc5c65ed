"""Column expressions shared by the operators: text, JSON, HTML, dates, vectors."""
