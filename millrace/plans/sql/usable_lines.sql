SELECT * FROM bom_lines WHERE material IS NOT NULL AND component IS NOT NULL AND qty_per > 0
