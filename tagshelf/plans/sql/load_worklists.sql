SELECT * FROM export_cells
