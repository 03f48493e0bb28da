SELECT * FROM raked_cells
