"""Column expressions for parsing, dates, the effort grid, geometry and projections."""
