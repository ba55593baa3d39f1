"""Reading input tables and publishing layers, documents and exports."""
