"""Jobs and reports, one module per domain.

Each job reads landed tables below a base folder with declared schemas and
returns a DataFrame; jobs that maintain a stored table merge into it and
return the stored table.
"""
