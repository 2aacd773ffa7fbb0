"""Click models: training, saving, scoring and export."""
