"""Table loading, workbook cells and files, publishing and export."""
