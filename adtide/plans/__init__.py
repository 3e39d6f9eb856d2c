"""Jobs over an extract folder, one per supported query."""
