"""Column functions: calendar, geography and H3 hexagon cells."""
