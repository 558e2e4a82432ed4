"""Reading and writing: raw extract folders, CSV files and the layered table store."""
